"""Assignment of records to output shards through a fixed set of virtual slots.

Records are hashed into a fixed number of slots, far more than there are shards. The bytes
of every slot are summed, and a small versioned table maps slots to shards. Rebalancing or
adding shards edits that table; records never change their slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from meteoflow.llm.columns import bind
from meteoflow.llm.storage import stored

SLOTS = 8192
# Bytes that a record takes besides its text.
RECORD_OVERHEAD = 16


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record key; it depends on nothing but the key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def with_slots(records: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Key, size in bytes and text checksum of every record, with its virtual slot."""
    body = F.coalesce(F.col(text), F.lit(""))
    return records.select(
        key,
        (F.octet_length(body) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(body).cast("long").alias("text_crc32"),
        slot_of(F.col(key), slots).alias("virtual_slot"),
    )


def slot_sizes(slotted: DataFrame) -> DataFrame:
    """Rows and bytes of every slot that holds records."""
    return slotted.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))


def first_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the slot map: largest slots first, each to the lightest shard so far.

    The fold runs over one row per slot, a number that is fixed and independent of the
    data. Columns: virtual_slot, shard, version.
    """

    def place(state: Column, slot: Column) -> Column:
        lightest = lambda loads: F.array_position(loads, F.array_min(loads)).cast("int")

        def put(at: Column) -> Column:
            return F.struct(
                F.transform(state["loads"], lambda load, k: F.when(k == at - 1, load + slot["n_bytes"]).otherwise(load)).alias("loads"),
                (at - 1).alias("shard"),
                slot["virtual_slot"].alias("virtual_slot"),
            )

        return bind(lightest(state["loads"]), put)

    empty = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.lit(0).alias("shard"),
        F.lit(-1).alias("virtual_slot"),
    )
    ordered = sizes.agg(F.sort_array(F.collect_list(F.struct("n_bytes", "virtual_slot")), asc=False).alias("slots"))

    def append(states: Column, slot: Column) -> Column:
        placed = place(states["state"], slot)
        return bind(
            placed,
            lambda state: F.struct(
                state.alias("state"),
                F.array_append(states["placed"], F.struct(state["virtual_slot"].alias("virtual_slot"), state["shard"].alias("shard"))).alias("placed"),
            ),
        )

    start = F.struct(empty.alias("state"), F.expr("cast(array() as array<struct<virtual_slot: int, shard: int>>)").alias("placed"))
    return ordered.select(F.explode(F.aggregate("slots", start, append)["placed"]).alias("at")).select(
        "at.virtual_slot", "at.shard", F.lit(1).alias("version")
    )


def add_shard(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map``, with one more shard than its ``shards``.

    Each old shard gives slots worth its surplus over the new mean size; all other slots
    stay, so only records that move into the new shard are rewritten.
    """
    loads = slot_map.join(sizes, "virtual_slot", "left").fillna(0, ["n_bytes"])
    by_shard = Window.partitionBy("shard")
    taken = F.sum("n_bytes").over(by_shard.orderBy(F.xxhash64("virtual_slot"), "virtual_slot"))
    surplus = F.sum("n_bytes").over(by_shard) - F.sum("n_bytes").over(Window.partitionBy("version")) / (shards + 1)
    return loads.select(
        "virtual_slot",
        F.when(taken <= surplus, F.lit(shards)).otherwise(F.col("shard")).alias("shard"),
        (F.col("version") + 1).alias("version"),
    )


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map`` after slot ``sizes`` have drifted apart.

    Shards above the mean size give slots worth their surplus, smallest first, to shards
    below it; slots new to the map go there too. All other slots keep their shard, so hardly
    more bytes move than must. Afterwards a shard is off the mean by a few slots at most,
    unless one slot alone exceeds it. All work is on one row per slot.
    """
    slots = slot_map.select("virtual_slot", "shard").join(sizes.select("virtual_slot", "n_bytes"), "virtual_slot", "full").fillna(0, ["n_bytes"])
    whole, of_shard = Window.partitionBy(F.lit(0)), Window.partitionBy("shard")
    mean = F.sum("n_bytes").over(whole) / shards
    given = F.sum("n_bytes").over(of_shard.orderBy("n_bytes", "virtual_slot")) <= F.sum("n_bytes").over(of_shard) - mean
    moves = F.col("shard").isNull() | (given & (F.col("n_bytes") > 0))
    slots = stored(slots.withColumns({"mean": mean, "moves": moves}), "shard-moves")

    # Free room of the shards and moving slots, each laid end to end from 0 to 1.
    kept = slots.where("not moves").groupBy("shard").agg(F.sum("n_bytes").alias("kept"))
    every = slots.agg(F.max("mean").alias("mean")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    room = every.join(kept, "shard", "left").withColumn("width", F.col("mean") - F.coalesce("kept", F.lit(0))).where("width > 0")
    room = room.withColumn("virtual_slot", F.lit(None).cast("int"))
    moving = slots.where("moves").withColumn("width", F.col("n_bytes").cast("double"))

    def laid(frame: DataFrame, order: str, share: float) -> DataFrame:
        """``share`` of its own width before the end of each row is where it stands."""
        end = F.sum("width").over(whole.orderBy(order))
        return frame.withColumn("at", (end - share * F.col("width")) / F.sum("width").over(whole)).select("at", "virtual_slot", "shard")

    line = laid(room, "shard", 1.0).union(laid(moving.withColumn("shard", F.lit(None).cast("int")), "virtual_slot", 0.5))
    taker = F.last("shard", ignorenulls=True).over(whole.orderBy("at", F.col("shard").isNull()))
    moved = line.withColumn("taker", taker).where("virtual_slot is not null").select("virtual_slot", "taker")
    version = slot_map.agg((F.max("version") + 1).alias("version")).first()["version"]
    return slots.join(moved, "virtual_slot", "left").select("virtual_slot", F.coalesce("taker", "shard").alias("shard"), F.lit(version).alias("version"))


def assign(slotted: DataFrame, slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """Shard and place within it for every record of ``slotted``.

    Places run from 0 without gaps in each shard. They are numbered within virtual slots and
    shifted by the sizes of the slots before, so no task needs a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (
        slotted.withColumn("place", within)
        .join(F.broadcast(offsets), "virtual_slot")
        .withColumn("slot", (F.col("offset") + F.col("place") - 1).cast("long"))
        .drop("offset", "place")
    )


def shard_records(records: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Put every record into one of ``shards`` shards of nearly equal bytes.

    ``records`` needs doc_id and text; a NULL text has no bytes. Rows with equal doc_ids
    share a slot. An empty table gives an empty result.
    """
    slotted = stored(with_slots(records, slots=slots), "shard-slots")
    sizes = stored(slot_sizes(slotted), "shard-sizes")
    return assign(slotted, stored(first_map(sizes, shards), "shard-map"), sizes)
