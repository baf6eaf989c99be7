"""Climate twins equal a search of all pairs, for crowded, lonely and equal stations."""

from __future__ import annotations

import math
import random

from meteoflow.plans import twins


def made_up_years():
    """Invented monthly temperatures: near copies, both hemispheres, one far beyond the others."""
    draw = random.Random(5)
    found = []
    for key in range(1, 160):
        mean, swing = draw.choice([(10, 9), (25, 3), (12, -8)]) if key % 3 else (draw.uniform(-20, 30), draw.uniform(-15, 15))
        values = [mean - swing * math.cos(2 * math.pi * m / 12) + draw.gauss(0, 0.3) for m in range(12)]
        found.append((key, draw.choice("ABBBB"), values))
    return [*found, (200, "A", found[0][2]), (201, "B", found[0][2]), (202, "C", [5000.0 + m for m in range(12)])]


def frames(spark, years):
    rows = [(key, f"{year}-{m + 1:02}", value) for key, _, values in years for m, value in enumerate(values) for year in (2021, 2022)]
    anomalies = spark.createDataFrame(rows, "station_id long, month string, normal_temp double")
    return anomalies, spark.createDataFrame([row[:2] for row in years], "station_id long, region_code string")


def test_twins_equal_a_search_of_all_pairs(spark):
    years = made_up_years()
    rows = twins.climate_twins(twins.yearly_profiles(*frames(spark, years))).collect()
    assert sorted(row.station_id for row in rows) == [key for key, _, _ in years]
    apart = lambda one, other: math.dist(one, other) / math.sqrt(12)
    by_key = {key: (region, values) for key, region, values in years}
    for row in rows:
        region, values = by_key[row.station_id]
        best = min(apart(values, other) for where, other in by_key.values() if where != region)
        twin_region, twin_values = by_key[row.twin_id]
        assert twin_region != region and math.isclose(row.distance, best, abs_tol=1e-9)
        assert math.isclose(apart(values, twin_values), best, abs_tol=1e-9)


def test_no_twins_without_a_second_region_or_a_whole_year(spark):
    years = [(1, "A", [1.0] * 12), (2, "A", [2.0] * 12), (3, None, [1.0] * 12), (4, "B", [1.0] * 11)]
    profiles = twins.yearly_profiles(*frames(spark, years))
    assert profiles.count() == 2 and twins.climate_twins(profiles).count() == 0
