"""Reference SQL texts kept beside the plans.

Each ``<query>.sql`` file in :mod:`meteoflow.plans` states in plain SQL (DuckDB
dialect, tables as views under their own names) what the query of the same
name returns. Tests run both and compare the rows.
"""

from __future__ import annotations

import os

_PLANS = os.path.join(os.path.dirname(__file__), "plans")


def available() -> list[str]:
    """Names of the queries that have a reference SQL file."""
    return sorted(f[:-4] for f in os.listdir(_PLANS) if f.endswith(".sql"))


def load(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    with open(os.path.join(_PLANS, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
