"""Groups of documents whose word shingles agree, by an exact Jaccard similarity join.

Two documents link when their shingle sets have at least a given Jaccard similarity; groups
are the connected components of these links. Rare shingles come first in one global order,
so similar documents must share some shingle in a short prefix of theirs.

1. Documents with equal sets are represented by one of them.
2. Documents that share a min-hash band are compared with the band's most typical document
   only. This joins large groups of near copies without comparing all their pairs.
3. Between the groups found so far, documents that share a prefix shingle become candidates
   if their sizes, the shingle's places and parity sketches of their sets allow a link. Each
   document's prefix is then lengthened by its estimated candidate cost, and candidates must
   share as many more prefix shingles before their whole sets are compared. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.arrow import map_texts
from meteoflow.llm.components import connected_components
from meteoflow.llm.row_filter import without_keys
from meteoflow.llm.storage import broadcast_if_small, stored
from meteoflow.llm.word_hashes import word_hashes

# Slots that count words, to estimate how rare a shingle is. More slots than distinct words
# make the estimates sharp; fewer cost time, not results.
SLOT_BITS = 23
BANDS, BAND_WIDTH = 8, 4
# Bits of the parity sketch: at most one of them differs for each shingle in which two sets do.
PARITY_BITS = 256
PROFILE = "doc_id long, n_shingles long, print_sum long, print_mix long, typical double, matches int, place array<int>, prefix array<long>, bands array<long>, parity array<long>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width``-word run, or of all words if they are fewer."""
    width = min(width, len(words))
    count = len(words) - width + 1 if width else 0
    total = np.full(count, width, np.uint64)
    for offset in range(width):
        total = (total ^ words[offset : offset + count]) * _MIX
        total ^= total >> np.uint64(32)
    return total


def rarest(levels: np.ndarray, width: int) -> np.ndarray:
    """Lowest level among the words of every shingle that :func:`shingles` gives."""
    width = min(width, len(levels))
    count = len(levels) - width + 1 if width else 0
    return np.minimum.reduce([levels[offset : offset + count] for offset in range(width)]) if count else levels[:0]


def word_levels(documents: DataFrame) -> np.ndarray:
    """Logarithmic frequency of every word slot over all documents, 1 for a single word.

    A slot counts all words that hash to it, so a word is never taken for rarer than it is.
    The result has a fixed size, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            words, _ = word_hashes(batch.column("text"))
            slots, counts = np.unique(words >> np.uint64(64 - SLOT_BITS), return_counts=True)
            total[slots] += counts.astype(np.uint32)
        used = np.flatnonzero(total)
        for start in range(0, len(used), 100_000):
            part = used[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part].astype(np.int64))], ["slot", "n"])

    counted = map_texts(documents.select("text"), count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    level = F.least(F.lit(127), 1 + F.floor(4 * F.log2("n"))).cast("byte")
    table = counted.where("n > 1").select("slot", level.alias("level")).toArrow()
    levels = np.ones(1 << SLOT_BITS, np.uint8)
    levels[table["slot"].to_numpy()] = table["level"].to_numpy()
    return levels


def profile(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document with what the join needs to find candidates, see ``PROFILE``.

    ``prefix`` holds the rarest shingles that other documents may share, ``place`` their
    places in the document's order.
    """
    levels = documents.sparkSession.sparkContext.broadcast(word_levels(documents))
    ranges = np.arange(BANDS * BAND_WIDTH, dtype=np.uint64) * np.uint64(2**64 // (BANDS * BAND_WIDTH))

    def describe(words: np.ndarray, of_slot: np.ndarray) -> tuple:
        every = shingles(words, width)
        found, first = np.unique(every, return_index=True)
        n = len(found)
        if not n:
            return 0, 0, 0, 0.0, 0, [], [], [], []
        level = rarest(of_slot[words >> np.uint64(64 - SLOT_BITS)], width)[first]
        order = np.sort((level.astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8)))
        needed = -(-percent * n // 100)
        cost = float(np.exp2((order[: n - needed + 1] >> np.uint64(56)).astype(np.float64) / 4).sum())
        matches = int(min(needed, 1 + np.log2(1 + cost)))
        prefix = order[: n - needed + matches]
        shared = np.flatnonzero(prefix >> np.uint64(56) > 1)
        # The smallest hash in each of equal ranges; an empty range borrows the next hash.
        lowest = found[np.searchsorted(found, ranges) % n].reshape(BANDS, BAND_WIDTH)
        bands = np.arange(BANDS, dtype=np.uint64)
        for column in lowest.T:
            bands = (bands ^ column) * _MIX
            bands ^= bands >> np.uint64(32)
        mixed = (found ^ (found >> np.uint64(31))) * _MIX
        parity = np.bincount((mixed >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64), minlength=PARITY_BITS) % 2
        signed = lambda values: values.view(np.int64)
        return (
            n,
            int(signed(found.sum(keepdims=True))[0]),
            int(signed((mixed ^ (mixed >> np.uint64(29))).sum(keepdims=True))[0]),
            float(level.mean()),
            matches,
            shared.astype(np.int32),
            signed(prefix[shared]),
            signed(bands),
            np.packbits(parity.astype(np.uint8)).view(np.int64),
        )

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PROFILE.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3]
        for batch in batches:
            words, starts = word_hashes(batch.column("text"))
            rows = [describe(words[start:end], levels.value) for start, end in zip(starts, starts[1:])]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return map_texts(documents.select("doc_id", "text"), describe_all, PROFILE)


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """doc_id and the whole set of shingle hashes of every document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column("text"))
            sets = [np.unique(shingles(words[start:end], width)).view(np.int64) for start, end in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return map_texts(documents.select("doc_id", "text"), collect, "doc_id long, shingles array<long>")


def similar_pairs(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The distinct ``pairs`` (left, right) whose whole shingle sets are similar enough."""
    pairs = stored(pairs.distinct(), "similar-pairs")
    ids = stored(pairs.select(F.col("left").alias("doc_id")).union(pairs.select("right")).distinct(), "similar-ids")
    sets = stored(shingle_sets(documents.join(broadcast_if_small(ids), "doc_id", "left_semi"), width), "similar-sets")
    left = sets.select(F.col("doc_id").alias("left"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("doc_id").alias("right"), F.col("shingles").alias("right_set"))
    common = F.size(F.array_intersect("left_set", "right_set"))
    union = F.size("left_set") + F.size("right_set") - F.col("common")
    compared = pairs.join(left, "left").join(right, "right").withColumn("common", common)
    return compared.where(100 * F.col("common") >= percent * union).select("left", "right")


def band_pairs(profiles: DataFrame) -> DataFrame:
    """Every document of a shared band with the band's most typical document."""
    bands = profiles.select("doc_id", "typical", F.explode("bands").alias("band"))
    typical = bands.groupBy("band").agg(F.max(F.struct("typical", "doc_id"))["doc_id"].alias("right"), F.count("*").alias("n"))
    return bands.join(typical.where("n > 1").drop("n"), "band").where("doc_id != right").select(F.col("doc_id").alias("left"), "right")


def number_components(postings: DataFrame) -> DataFrame:
    """Number the components of each token from 0; tokens of one component only are left out."""
    ends = postings.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    met = stored(ends.where("low != high").select("token"), "similar-tokens")
    owners = postings.select("token", "component").join(broadcast_if_small(met), "token", "left_semi").distinct()
    of_token = Window.partitionBy("token")
    number = F.row_number().over(of_token.orderBy("component")) - 1
    return stored(owners.withColumns({"number": number, "last": F.count("*").over(of_token) - 1}), "similar-numbers")


def across_components(postings: DataFrame) -> DataFrame:
    """All pairs of ``postings`` with one token but different components, as left_ and right_ columns.

    Written in binary, two different numbers of components agree down to one digit, which is
    0 for the smaller and 1 for the larger. Their postings meet at that digit only. So each
    pair is found once, and the members of a large component never meet each other.
    """
    digits = F.sequence(F.lit(0), F.length(F.bin("last")) - 1)
    placed = postings.join(broadcast_if_small(number_components(postings)), ["token", "component"]).withColumn("digit", F.explode(digits))
    placed = placed.withColumns({"above": F.expr("shiftright(number, digit + 1)"), "bit": F.expr("shiftright(number, digit) % 2")})
    meeting = ["token", "digit", "above"]
    sided = lambda bit, side: placed.where(F.col("bit") == bit).select(*meeting, *[F.col(name).alias(f"{side}_{name}") for name in postings.columns if name != "token"])
    return sided(0, "left").join(sided(1, "right"), meeting)


def prefix_pairs(profiles: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs between components: they share prefix shingles and may be similar enough.

    ``profiles`` has a component for every document. Shingles that only one component has in
    its prefixes are dropped before documents meet.
    """
    n = F.col("n_shingles")
    postings = (
        profiles.select("doc_id", "component", "n_shingles", "parity", F.explode(F.arrays_zip("prefix", "place")).alias("at"))
        .select("doc_id", "component", "n_shingles", "parity", F.col("at.prefix").alias("token"), F.col("at.place").alias("place"))
        .where(F.col("place") <= n - F.ceil(percent * n / 100))
    )
    sizes = F.col("left_n_shingles") + F.col("right_n_shingles")
    rest = F.least(F.col("left_n_shingles") - F.col("left_place"), F.col("right_n_shingles") - F.col("right_place"))
    differ = sum(F.bit_count(F.col("left_parity")[k].bitwiseXOR(F.col("right_parity")[k])) for k in range(PARITY_BITS // 64))
    may_link = ((100 + percent) * rest >= percent * sizes) & ((100 + percent) * differ <= (100 - percent) * sizes)
    pairs = across_components(postings).where(may_link).select(F.col("left_doc_id").alias("left"), F.col("right_doc_id").alias("right"))
    pairs = stored(pairs.distinct(), "similar-candidates")

    details = profiles.select("doc_id", "matches", "prefix")
    sided = lambda side: details.select(*[F.col(name).alias(side if name == "doc_id" else f"{side}_{name}") for name in details.columns])
    shared = F.size(F.array_intersect("left_prefix", "right_prefix"))
    return (
        pairs.join(sided("left"), "left")
        .join(sided("right"), "right")
        .where(shared >= F.least("left_matches", "right_matches"))
        .select("left", "right")
    )


def labelled(frame: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Add ``component`` to ``frame``: the label of ``column``, or its own value without one."""
    return frame.join(labels, frame[column] == labels["node"], "left").withColumn("component", F.coalesce("component", column)).drop("node")


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Label every document with the smallest doc_id that similar documents lead to.

    Returns doc_id, n_shingles and component_id. Words are runs without ASCII white space, A
    to Z lower-cased; a text of fewer than ``width`` words is one shingle. Documents link at
    a Jaccard similarity of ``percent`` hundredths. NULL texts and texts without words have
    no shingles and link with nothing. Shingles are compared by 64-bit hashes.
    """
    texts = documents.select("doc_id", "text")
    profiles = stored(profile(texts, width, percent), "similar-profiles")
    prints = ["n_shingles", "print_sum", "print_mix"]
    equal = profiles.where("n_shingles > 0").groupBy(prints).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = profiles.select("doc_id", *prints).join(broadcast_if_small(stored(equal, "similar-equal")), prints, "left")
    members = stored(members.select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "similar-members")
    copies = stored(members.where("doc_id != first").select("doc_id"), "similar-copies")
    distinct = profiles.where("n_shingles > 0").join(broadcast_if_small(copies), "doc_id", "left_anti")
    near = stored(similar_pairs(band_pairs(distinct), texts, width, percent), "similar-near")
    grouped = labelled(distinct, connected_components(near), "doc_id")
    links = near.union(similar_pairs(prefix_pairs(grouped, percent), texts, width, percent))
    return labelled(members, connected_components(links), "first").select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with only the first of every group of similar ones, columns unchanged."""
    others = stored(similar_groups(documents, width, percent).where("doc_id != component_id").select("doc_id"), "similar-others")
    return without_keys(documents, others)
