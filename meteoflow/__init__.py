"""Weather-station analytics on Spark.

Typed observations, monthly statistics, same-date gaps between station series,
side-by-side comparison tables, landing-zone quality checks, current-reading
maintenance and their streaming counterparts, all as DataFrame plans built from
Spark's own operators.
"""

__version__ = "0.1.0"
