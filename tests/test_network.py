"""Stations on the globe: nearest neighbours and cells in reach equal a search of everything."""

from __future__ import annotations

import math
import random

from meteoflow import sources
from meteoflow.plans import network

SCHEMA = "station_id long, latitude double, longitude double"


def made_up_stations():
    """Invented positions: dense and lonely ones, both poles, the date line, shared places."""
    draw = random.Random(7)
    spots = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    spots += [(draw.gauss(50, 0.01), draw.gauss(8, 0.01)) for _ in range(60)]
    spots += [(draw.uniform(88, 90), draw.uniform(-180, 180)) for _ in range(20)]
    spots += [(draw.uniform(-10, 10), draw.choice([-1, 1]) * draw.uniform(179, 180)) for _ in range(20)]
    spots += [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0)] + [(12.5, 42.25)] * 30
    return list(enumerate([(float(a), float(b)) for a, b in spots], start=1))


def apart(one, other):
    (a, b), (c, d) = ([math.radians(value) for value in spot] for spot in (one, other))
    share = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * math.asin(math.sqrt(min(1.0, share)))


def test_nearest_stations_equal_a_search_of_all(spark):
    placed = made_up_stations()
    odd = [(900, None, 3.0), (901, 4.0, None), (902, float("nan"), 1.0), (903, 91.0, 0.0), (904, 0.0, 200.0)]
    stations = spark.createDataFrame([(key, *spot) for key, spot in placed] + odd, SCHEMA)
    found = {}
    for row in network.nearest_stations(stations, 4).collect():
        found.setdefault(row.station_id, set()).add(row.neighbour_id)
    for key, spot in placed:
        others = sorted((round(apart(spot, other) * 1e12), n) for n, other in placed if n != key)
        assert found.pop(key) == {n for _, n in others[:4]}, key
    assert not found


def test_few_stations_are_all_neighbours(spark):
    stations = spark.createDataFrame([(1, 0.0, 0.0), (2, 80.0, 170.0), (3, -80.0, 10.0)], SCHEMA)
    assert network.nearest_stations(stations, 5).count() == 6
    assert network.nearest_stations(stations.limit(0), 5).count() == 0


def test_no_station_is_compared_with_all(spark):
    stations = spark.createDataFrame([(1, 0.0, 0.0)], SCHEMA)
    plan = network.nearest_stations(stations)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_cells_in_reach_equal_a_search_of_all(spark):
    placed = [(1, (90.0, 3.0)), (2, (-89.2, 100.0)), (3, (0.5, 179.9)), (4, (60.0, -180.0)), (5, (45.3, 7.7))]
    stations = spark.createDataFrame([(key, *spot) for key, spot in placed], SCHEMA)
    found = [(row.station_id, row.latitude, row.longitude) for row in network.cells_in_reach(stations, 250.0).collect()]
    grid = [(y - 89.5, x - 179.5) for y in range(180) for x in range(360)]
    assert sorted(found) == sorted((key, *cell) for key, spot in placed for cell in grid if apart(spot, cell) * 6371 <= 250)


def test_drifting_sensor_stands_out(spark):
    stations = spark.createDataFrame([(1, 50.0, 8.0), (2, 50.1, 8.0), (3, 50.0, 8.1), (4, None, None)], SCHEMA)
    anomalies = spark.createDataFrame(
        [(1, "2021-01", 5.0), (2, "2021-01", 1.0), (3, "2021-01", 2.0), (4, "2021-01", 0.5), (1, "2021-02", 1.0), (2, "2021-03", None), (9, "2021-01", 1.0)],
        "station_id long, month string, anomaly double",
    )
    rows = {tuple(row) for row in network.neighbour_check(anomalies, stations, 2).collect()}
    assert rows == {
        (1, "2021-01", 5.0, 2, 1.5, 3.5),
        (2, "2021-01", 1.0, 2, 3.5, -2.5),
        (3, "2021-01", 2.0, 2, 3.0, -1.0),
        (4, "2021-01", 0.5, 0, None, None),
        (1, "2021-02", 1.0, 0, None, None),
    }


def test_neighbour_search_keeps_its_tasks_however_few_bytes_meet(spark, small):
    found = network.nearest_stations(sources.stations(spark, small))
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
