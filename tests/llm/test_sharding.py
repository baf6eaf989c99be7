from collections import defaultdict

from meteoflow.llm import sharding
from tests.llm.rows import ODD, documents, text


def test_shards_are_even_and_places_gapless(spark):
    texts = [*ODD, *[text(k, 1 + k % 9) for k in range(400)]]
    rows = sharding.shard_records(documents(spark, texts), 5).collect()
    assert {row.doc_id: row.size for row in rows} == {k: len((body or "").encode()) + 16 for k, body in enumerate(texts)}
    places, sizes = defaultdict(list), defaultdict(int)
    for row in rows:
        places[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(found) == list(range(len(found))) for found in places.values())
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) < 1000
    assert sharding.shard_records(documents(spark, texts).limit(0), 5).count() == 0


def test_added_shard_takes_rows_only_into_itself(spark):
    slotted = sharding.with_slots(documents(spark, [text(k) for k in range(400)]), slots=200)
    sizes = sharding.slot_sizes(slotted)
    before = sharding.first_map(sizes, 4)
    after = sharding.add_shard(before, sizes, 4)
    old, new = ({row.virtual_slot: row for row in frame.collect()} for frame in (before, after))
    moved = {slot for slot in old if old[slot].shard != new[slot].shard}
    assert old.keys() == new.keys() and {new[slot].shard for slot in moved} == {4}
    assert 0.15 < len(moved) / len(old) < 0.25 and {row.version for row in new.values()} == {2}


def test_rebalancing_evens_out_a_skewed_batch(spark):
    sizes = lambda rows: spark.createDataFrame(rows, "virtual_slot int, n_rows long, n_bytes long")
    before = sharding.first_map(sizes([(slot, 1, 100) for slot in range(200)]), 4)
    old = {row.virtual_slot: row.shard for row in before.collect()}
    # Slots of the first shard grow threefold, and ten slots are new.
    grown = {slot: 300 if old.get(slot) == 0 else 100 for slot in range(210)}
    rows = sharding.rebalance(before, sizes([(slot, 1, size) for slot, size in grown.items()]), 4).collect()
    new = {row.virtual_slot: row.shard for row in rows}
    loads = [sum(grown[slot] for slot in new if new[slot] == shard) for shard in range(4)]
    assert len(rows) == len(new) == 210 and max(loads) - min(loads) <= 600
    moved = [slot for slot in old if old[slot] != new[slot]]
    assert all(old[slot] == 0 for slot in moved) and sum(grown[slot] for slot in moved) <= 15000 - sum(grown.values()) / 4
    assert {row.version for row in rows} == {2}


def test_rebalancing_leaves_even_shards_alone(spark):
    sizes = spark.createDataFrame([(slot, 1, 100) for slot in range(40)], "virtual_slot int, n_rows long, n_bytes long")
    before = sharding.first_map(sizes, 4)
    place = lambda slot_map: {row.virtual_slot: row.shard for row in slot_map.collect()}
    assert place(sharding.rebalance(before, sizes, 4)) == place(before)
