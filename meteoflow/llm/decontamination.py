"""Benchmark passages in training documents, found despite replaced words.

Spaced seeds hash the words at fixed positions of a short window and ignore the others, so a
replaced word spoils only the seeds that look at it. Every window of every document is
looked up among the benchmark's seeds; around each hit the document and the benchmark item
are compared word by word, and stretches that agree in enough words are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.arrow import map_texts
from meteoflow.llm.row_filter import without_keys
from meteoflow.llm.storage import stored
from meteoflow.llm.word_hashes import word_hashes

# Window positions that each seed looks at (1) or ignores (0). The last one finds items in which
# every fifth word is replaced.
SEEDS = ("11111111", "1110110111", "11010111011", "111001001111", "111101111")
# A reported stretch has this many equal words at least ...
MIN_WORDS = 13
# ... and this share of equal words. Of items up to ``MIN_WORDS`` words the share is enough.
MIN_SHARE = 0.8
# Items up to MIN_WORDS words are looked up by every three words in a row: with a fifth of their
# words replaced three such words remain. Items below WHOLE_WORDS must match in all words, and
# one or two words say nothing.
SHORT_SEED = "111"
WHOLE_WORDS = 8
# Documents go for matches from this many words: still shorter questions turn up by chance.
REMOVED_WORDS = 5
# Benchmark text broadcast at once; larger benchmarks are worked off in blocks.
BLOCK_BYTES = 32_000_000
FILTER_BITS = 22
# Hits, and compared words, held at once.
BLOCK_HITS = 1_000_000


class Index(NamedTuple):
    """Seeds of one block of benchmark items, sorted by hash."""

    items: list[int]
    seeds: list[str]
    words: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    passes: np.ndarray


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """Hash of the looked-at words for every window of ``words``."""
    count = max(0, len(words) - len(seed) + 1)
    total = np.full(count, len(seed), np.uint64)
    for offset, used in enumerate(seed):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + count]
            total ^= total >> np.uint64(29)
    return total * np.uint64(0xBF58476D1CE4E5B9)


def build_index(items: list[tuple[int, str]]) -> Index:
    words, starts = word_hashes(pa.array([text for _, text in items], pa.string()), bare=True)
    found = [seed_hashes(words, seed) for seed in SEEDS]
    places = [np.arange(len(part)) for part in found]
    sizes = np.repeat(np.diff(starts), np.diff(starts))
    short = np.flatnonzero((sizes >= len(SHORT_SEED)) & (sizes <= MIN_WORDS))
    short = short[short <= len(words) - len(SHORT_SEED)]
    hashes, places = np.concatenate([*found, seed_hashes(words, SHORT_SEED)[short]]), np.concatenate([*places, short])
    order = np.argsort(hashes, kind="stable")
    passes = np.zeros(1 << FILTER_BITS, bool)
    passes[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return Index([item for item, _ in items], [*SEEDS, *([SHORT_SEED] if len(short) else [])], words, starts, hashes[order], places[order], passes)


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch of ``equal`` with the most equal words among those in which
    their share is ``MIN_SHARE`` or more. It begins and ends with an equal word."""
    same = np.concatenate([[0], np.cumsum(equal)])
    # A stretch has the share if the balance at its end is no lower than at its start.
    balance = 100 * same - round(100 * MIN_SHARE) * np.arange(len(same))
    begins = np.searchsorted(-np.minimum.accumulate(balance), -balance, "left")
    end = int(np.argmax(same - same[begins]))
    inside = np.flatnonzero(equal[begins[end] : end]) + begins[end]
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def enough_words(size: int) -> int:
    """Equal words that a match of an item of ``size`` words needs."""
    return size if size < WHOLE_WORDS else min(MIN_WORDS, -(-round(100 * MIN_SHARE) * size // 100))


def seed_hits(index: Index, words: np.ndarray, seed: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` and in the index with equal hashes under ``seed``, in blocks."""
    hashes = seed_hashes(words, seed)
    at = np.flatnonzero(index.passes[hashes >> np.uint64(64 - FILTER_BITS)])
    low, high = (np.searchsorted(index.hashes, hashes[at], side) for side in ("left", "right"))
    at, low, count = at[high > low], low[high > low], (high - low)[high > low]
    block = np.cumsum(count) // BLOCK_HITS
    for start, end in zip(*(np.searchsorted(block, np.unique(block), side) for side in ("left", "right"))):
        own = count[start:end]
        rank = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        yield np.repeat(at[start:end], own), index.places[np.repeat(low[start:end], own) + rank]


def overlaps(index: Index, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(document, item, equal words, first word, end word) of every shared stretch in a batch.

    Documents and items are given by their places in the batch and the index. Of several
    stretches of one item in one document the longest is kept; once all words of an item are
    found, its other hits in that document are skipped.
    """
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for seed in index.seeds:
        for at, place in seed_hits(index, words, seed):
            item = np.searchsorted(index.starts, place, "right") - 1
            pair = (np.searchsorted(starts, at, "right") - 1) * len(index.items) + item
            # Hits of one item at one shift belong to the same alignment.
            span = len(words) + len(index.words)
            pair, shift = np.divmod(np.unique(pair * span + at - place + len(index.words)), span)
            pairs, first = np.unique(pair, return_index=True)
            for key, shifts in zip(pairs.tolist(), np.split(shift - len(index.words), first[1:])):
                d, i = divmod(key, len(index.items))
                wanted = index.words[index.starts[i] : index.starts[i + 1]]
                step = max(1, BLOCK_HITS // len(wanted))
                for start in range(0, len(shifts), step):
                    best = found.get((d, i), (enough_words(len(wanted)) - 1,))[0]
                    if best == len(wanted):
                        break
                    places = shifts[start : start + step, None] + np.arange(index.starts[i], index.starts[i + 1])
                    inside = (places >= starts[d]) & (places < starts[d + 1])
                    equal = inside & (words[np.where(inside, places, 0)] == wanted)
                    total = equal.sum(axis=1)
                    for row in np.argsort(-total, kind="stable"):
                        if total[row] <= best:
                            break
                        begin, stop = best_stretch(equal[row])
                        same = int(equal[row, begin:stop].sum())
                        if same > best:
                            best, offset = same, int(places[row, 0] - starts[d])
                            found[d, i] = (same, offset + begin, offset + stop)
    return [(*key, *value) for key, value in found.items()]


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document repeats, with replaced words allowed.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id,
    item_id, n_words (equal words), first_word and end_word (the stretch in the document,
    counted in words without pure punctuation). Documents without an overlap give no row,
    nor do NULL texts, or items of fewer than three words. Items are taken once, whatever
    their number of rows; repeated rows of a document give repeated rows.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    context = documents.sparkSession.sparkContext

    def find(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = context.broadcast(build_index([tuple(row) for row in part.collect()]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, starts = word_hashes(batch.column("text"), bare=True)
                rows = overlaps(index.value, words, starts)
                columns = list(zip(*rows)) if rows else [()] * 5
                ids = batch.column("doc_id").take(pa.array(columns[0], pa.int64()))
                found = pa.array([index.value.items[item] for item in columns[1]], pa.int64())
                numbers = [pa.array(column, pa.int64()) for column in columns[2:]]
                yield pa.RecordBatch.from_arrays([ids, found, *numbers], ["doc_id", "item_id", "n_words", "first_word", "end_word"])

        return map_texts(documents.select("doc_id", "text"), search, "doc_id long, item_id long, n_words long, first_word long, end_word long")

    return reduce(DataFrame.union, map(find, range(blocks)))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that repeat a benchmark item of five words or more, columns unchanged."""
    found = find_overlaps(documents, benchmark).where(F.col("n_words") >= REMOVED_WORDS)
    return without_keys(documents, stored(found.select("doc_id").distinct(), "contaminated"))
