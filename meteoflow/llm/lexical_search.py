"""Ranked word search: the best documents for each of many queries, by a term-document grid.

Every task lays its documents out as a grid of terms by documents whose cells hold impacts
(how much a term counts in a document). The grid is kept as a quadtree of its non-empty
cells, each with the largest impact inside it. A query follows the rows of its terms down
the tree together, halving the range of documents at each step: the weighted maxima of a
range bound the score of all documents in it, so ranges are opened best first and most of
them never, yet no better document is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.arrow import map_texts

# Documents per grid. A task searches its documents grid by grid and keeps the best so far.
GRID_DOCUMENTS = 8192
# Ranges opened at once, the best ones first.
OPENED = 512
# Query text broadcast at once; larger query tables are worked off in blocks.
BLOCK_BYTES = 32_000_000
# Every byte of a term stays, A to Z in lower case; the other ASCII characters separate terms.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


class Queries(NamedTuple):
    """Queries with their terms as row numbers of the grid."""

    ids: list[int | None]
    terms: pa.Array
    rows: list[np.ndarray]


class Grid(NamedTuple):
    """Quadtree of a term-document grid, all cells of all levels in one numbering from the root.

    ``kinds`` marks which quarters of a cell are not empty, ``first`` is the number of the first
    of them. The last number stands for an empty cell.
    """

    depth: int
    peaks: np.ndarray
    kinds: np.ndarray
    first: np.ndarray


# How many quarters before the given one a cell has, by its kind.
BEFORE = np.array([[(kind & ((1 << quarter) - 1)).bit_count() for quarter in range(4)] for kind in range(16)])


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts``, and where each text's terms start (with an end mark).

    Terms are the longest runs of ASCII letters, digits and non-ASCII characters, A to Z
    lower-cased. NULL texts have none.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, places, content = texts.buffers()
    places = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    plain = bytes(memoryview(content or b"")[places[0] : places[-1]]).translate(TERM_BYTES)
    lists = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), pa.py_buffer(places - places[0]), pa.py_buffer(plain)))
    terms = lists.flatten()
    kept = pc.greater(pc.binary_length(terms), 0)
    before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])
    return terms.filter(kept), before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def read_queries(items: list[tuple[int | None, str]]) -> Queries:
    """Rows that share an id make one query of all their terms."""
    by_id: dict[int | None, list[str]] = {}
    for item, text in items:
        by_id.setdefault(item, []).append(text)
    found, starts = split_terms(pa.array([" ".join(texts) for texts in by_id.values()], pa.string()))
    terms = found.unique()
    rows = pc.index_in(found, value_set=terms).to_numpy()
    return Queries(list(by_id), terms, [np.unique(rows[start:end]) for start, end in zip(starts, starts[1:])])


def postings(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in every text with repeats, then (text, term, occurrences) of those among ``terms``."""
    found, starts = split_terms(texts)
    row = pc.fill_null(pc.index_in(found, value_set=terms), -1).to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    known = row >= 0
    cells, times = np.unique(text[known] * len(terms) + row[known], return_counts=True)
    return np.diff(starts), *np.divmod(cells, max(1, len(terms))), times


def build_grid(row: np.ndarray, column: np.ndarray, impact: np.ndarray) -> Grid:
    """Quadtree over distinct cells (row, column), of which there is at least one."""
    depth = max(1, int(max(row.max(), column.max())).bit_length())
    codes = np.zeros(len(row), np.int64)
    for bit in range(depth):
        codes |= ((row >> bit & 1) << (2 * bit + 1)) | ((column >> bit & 1) << (2 * bit))
    order = np.argsort(codes)
    codes, peak = codes[order], impact[order].astype(np.float64)
    levels = [(peak, np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64))]
    for _ in range(depth):
        starts = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
        kinds = np.add.reduceat(1 << (codes & 3), starts)
        codes, peak = codes[starts] >> 2, np.maximum.reduceat(peak, starts)
        levels.append((peak, kinds, starts))
    levels.reverse()
    ends = np.cumsum([len(peak) for peak, _, _ in levels])
    first = [starts + end for (_, _, starts), end in zip(levels, ends)]
    joined = lambda parts: np.concatenate([*parts, [0]])
    return Grid(depth, joined([peak for peak, _, _ in levels]), joined([kinds for _, kinds, _ in levels]), joined(first))


def best_columns(grid: Grid, rows: np.ndarray, weights: np.ndarray, least: float, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns with a weighted sum of impacts over ``rows`` of ``least`` or more, and the sums.

    At least the ``top`` best such columns are returned, and all that equal the last of them.
    Sums are exact: whole numbers far below 2^53.
    """
    empty = len(grid.peaks) - 1
    cells = np.zeros((1, len(rows)), np.int64)
    column, level = np.zeros(1, np.int64), np.zeros(1, np.int64)
    bound = grid.peaks[cells] @ weights
    columns, sums = np.zeros(0, np.int64), np.zeros(0)
    while len(bound):
        if len(bound) > OPENED:
            order = np.argpartition(-bound, OPENED)
            now, later = order[:OPENED], order[OPENED:]
        else:
            now, later = np.arange(len(bound)), np.arange(0)
        lower = rows >> (grid.depth - 1 - level[now])[:, None] & 1
        kinds, first = grid.kinds[cells[now]], grid.first[cells[now]]
        halves = []
        for right in (0, 1):
            quarter = 2 * lower + right
            halves.append(np.where(kinds >> quarter & 1, first + BEFORE[kinds, quarter], empty))
        opened = np.concatenate(halves)
        opened_bound = grid.peaks[opened] @ weights
        opened_column = np.concatenate([2 * column[now], 2 * column[now] + 1])
        opened_level = np.tile(level[now] + 1, 2)
        done = opened_level == grid.depth
        hit = done & (opened_bound >= least)
        if hit.any():
            columns, sums = np.concatenate([columns, opened_column[hit]]), np.concatenate([sums, opened_bound[hit]])
            if len(sums) >= top:
                least = max(least, np.partition(sums, len(sums) - top)[len(sums) - top])
                columns, sums = columns[sums >= least], sums[sums >= least]
        more, rest = ~done & (opened_bound >= least), later[bound[later] >= least]
        join = lambda old, new: np.concatenate([old[rest], new[more]])
        cells, column, level, bound = join(cells, opened), join(column, opened_column), join(level, opened_level), join(bound, opened_bound)
    return columns, sums


class Best:
    """The best documents of every query among those seen so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, top: int):
        self.queries, self.weights, self.top = queries, weights, top
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries.ids)

    def add(self, ids: np.ndarray, grid: Grid) -> None:
        """Search ``grid``, whose columns stand for the documents ``ids``."""
        for number, rows in enumerate(self.queries.rows):
            documents, scores = self.found[number]
            least = max(1.0, scores[-1]) if len(scores) == self.top else 1.0
            columns, sums = best_columns(grid, rows, self.weights[rows], least, self.top)
            documents, scores = np.concatenate([documents, ids[columns]]), np.concatenate([scores, sums])
            order = np.lexsort([documents, -scores])[: self.top]
            self.found[number] = documents[order], scores[order]

    def batch(self) -> pa.RecordBatch:
        items = [item for item, (documents, _) in zip(self.queries.ids, self.found) for _ in documents]
        columns = [np.concatenate([found[k] for found in self.found] or [np.zeros(0)]).astype(np.int64) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), *map(pa.array, columns)], ["item_id", "doc_id", "score"])


def corpus_counts(documents: DataFrame, terms: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and how many documents hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            sizes, _, row, _ = postings(batch.column("text"), terms)
            total[:-2] += np.bincount(row, minlength=len(terms))
            total[-2:] += np.count_nonzero(sizes), sizes.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    for term, n in map_texts(documents.select("text"), count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def best_of_tasks(documents: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The ``top`` best documents of every query within every task."""
    filled, length, held = corpus_counts(documents, queries.terms)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in held.tolist()], np.float64)
    shared = documents.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best, waiting = Best(queries, weights, top), []

        def finish() -> None:
            ids, sizes = (np.concatenate([part[k] for part in waiting]) for k in (0, 1))
            if sum(len(part[2]) for part in waiting):
                before = np.cumsum([0, *[len(part[0]) for part in waiting]])
                text = np.concatenate([part[2] + start for part, start in zip(waiting, before)])
                row, times = (np.concatenate([part[k] for part in waiting]) for k in (3, 4))
                # Documents of like length lie together: their impacts are alike, which makes bounds sharp.
                order = np.argsort(sizes, kind="stable")
                column = np.empty(len(order), np.int64)
                column[order] = np.arange(len(order))
                norm = 50 + 50 * sizes[text] * filled // length
                best.add(ids[order], build_grid(row, column[text], 1_000_000_000 * times // (1000 * times + 20 * norm)))
            waiting.clear()

        for batch in batches:
            waiting.append((batch.column("doc_id").to_numpy(), *postings(batch.column("text"), queries.terms)))
            if sum(len(part[0]) for part in waiting) >= GRID_DOCUMENTS:
                finish()
        if waiting:
            finish()
        yield best.batch()

    return map_texts(documents.select("doc_id", "text"), search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents that score highest for every query, as item_id, rank, doc_id and score.

    ``documents`` has doc_id and text, ``queries`` item_id and text. A document's score sums the
    weights of the query's terms, rare ones more, by how often it holds them for its length;
    repeats in the query don't count. Documents without any of the terms are left out, equal
    scores go by doc_id. NULL texts hold no terms. Repeated rows of documents are ranked each
    for itself. All documents are searched; only query terms and the counts of documents that
    hold them pass through the driver, in blocks of bounded size.
    """
    items = queries.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = [
        best_of_tasks(documents, read_queries([tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]), top)
        for block in range(blocks)
    ]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
