from meteoflow.llm import row_filter


def test_splits_and_removes_by_key(spark):
    rows = [(k if k % 11 else None, f"t{k}") for k in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, marks string")
    keys = spark.createDataFrame([(k,) for k in range(0, 3000, 7)] * 2 + [(None,)], "doc_id long")
    possible, rest = row_filter.split_by_keys(frame, keys)
    found, others = ([tuple(row) for row in part.collect()] for part in (possible, rest))
    assert sorted(found + others, key=str) == sorted(rows, key=str)
    assert {row for row in rows if row[0] is not None and row[0] % 7 == 0} <= set(found) and len(found) < 400
    left = row_filter.without_keys(frame, keys)
    assert left.columns == frame.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted((row for row in rows if row[0] is None or row[0] % 7), key=str)
    assert row_filter.without_keys(frame, keys.limit(0)).count() == 2000
    assert row_filter.without_keys(frame.limit(0), keys).count() == 0
