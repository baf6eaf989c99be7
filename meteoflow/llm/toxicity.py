"""Toxicity scores of whole texts from overlapping windows.

Every word enters a bidirectional gated recurrent network with two kinds of inputs: how much
the word itself speaks for toxicity, and how much its character sequences do, so unseen forms
of known words count too. The network scores all overlapping windows of a text; the highest
window is the text's score. It is trained on texts labelled as a whole: in every round the
highest window of each text is the one that learns.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm import gru
from meteoflow.llm.arrow import map_texts
from meteoflow.llm.word_hashes import PUNCTUATION

WINDOW, STEP = 32, 8
HIDDEN = 8
ROUNDS = 60
# Labelled texts the network learns from, at most, of each label, and their bytes together.
TRAINING_TEXTS = 2_500
TRAINING_BYTES = 50_000_000
# Character sequences of these byte lengths, with marks for the word's start and end.
GRAMS = (4, 6)
SLOT_BITS = 18
START, END = b"\x02", b"\x03" + bytes(max(GRAMS))
# Windows scored at once; few enough for their states to stay in a processor's cache.
CHUNK = 1024


class Words(NamedTuple):
    """Distinct words of a batch, each word's number in the text, and where texts start."""

    distinct: pa.Array
    numbers: np.ndarray
    starts: np.ndarray


def words_of(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    encoded = pc.utf8_trim(lists.flatten(), PUNCTUATION).dictionary_encode()
    keep = pc.not_equal(encoded.dictionary, "").to_numpy(zero_copy_only=False)[encoded.indices.to_numpy()] if len(encoded) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(keep)])
    return Words(encoded.dictionary, encoded.indices.to_numpy()[keep], before[lists.offsets.to_numpy() - lists.offsets[0].as_py()])


def slots(distinct: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Slots of all words, then of all their character sequences per length; and each word's first sequence."""
    values = distinct.to_numpy(zero_copy_only=False)
    whole = pd.util.hash_array(values, categorize=False) >> np.uint64(64 - SLOT_BITS)
    data = np.frombuffer(START + (END + START).join([word.encode() for word in values]) + END, np.uint8).astype(np.uint64)
    lengths = pc.binary_length(distinct).to_numpy() + 2
    starts = np.cumsum(lengths + len(END) - 1) - (lengths + len(END) - 1)
    first = np.cumsum(lengths) - lengths
    at = np.repeat(starts - first, lengths) + np.arange(lengths.sum())
    found = [whole.astype(np.int64)]
    for length in GRAMS:
        packed = sum(data[at + k] << np.uint64(8 * k) for k in range(length))
        found.append(((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return found, first


def inputs(distinct: pa.Array, evidence: list[np.ndarray]) -> np.ndarray:
    """Input vector of every distinct word: its own evidence, and the highest and mean evidence
    of its character sequences of each length."""
    if not len(distinct):
        return np.zeros((1, 1 + 2 * len(GRAMS)), np.float32)
    (whole, *grams), first = slots(distinct)
    columns = [evidence[0][whole]]
    lengths = np.diff(np.append(first, len(grams[0])))
    for slot, weight in zip(grams, evidence[1:]):
        values = weight[slot]
        columns += [np.maximum.reduceat(values, first), np.add.reduceat(values, first) / lengths]
    return np.stack(columns, axis=1).astype(np.float32)


def windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word places (steps, windows), their mask and the text of every overlapping window.

    Windows start every ``STEP`` words until the text's end is covered; a text without words
    has one empty window.
    """
    lengths = np.diff(starts)
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // STEP))
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = starts[text] + number * STEP + np.arange(WINDOW)[:, None]
    mask = places < starts[text + 1]
    return np.where(mask, places, 0), mask.astype(np.float32), text


def text_scores(words: Words, table: np.ndarray, weights: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Highest window score of every text, the window it comes from, and all windows."""
    places, mask, text = cut = windows(words.starts)
    numbers = words.numbers if len(words.numbers) else np.zeros(1, np.int64)
    parts = [slice(k, k + CHUNK) for k in range(0, len(text), CHUNK)]
    projected = gru.project(table, weights)
    every = np.concatenate([gru.scores(projected, numbers[places[:, part]], mask[:, part], weights) for part in parts] or [np.zeros(0)])
    order = np.lexsort((every, text))
    last = order[np.searchsorted(text[order], np.arange(len(words.starts) - 1), "right") - 1]
    return every[last], last, cut


def weigh_evidence(words: Words, labels: np.ndarray) -> list[np.ndarray]:
    """Smoothed log-odds of toxicity for every slot, from the texts that hold it."""
    (whole, *grams), first = slots(words.distinct)
    bounds = np.append(first, len(grams[0]))
    counts = [np.zeros((2, 1 << SLOT_BITS)) for _ in range(1 + len(GRAMS))]
    for label, start, end in zip(labels, words.starts, words.starts[1:]):
        own = np.unique(words.numbers[start:end])
        counts[0][label, np.unique(whole[own])] += 1
        at = np.concatenate([np.arange(bounds[k], bounds[k + 1]) for k in own] or [np.zeros(0, np.int64)])
        for count, slot in zip(counts[1:], grams):
            count[label, np.unique(slot[at])] += 1
    total = np.maximum(np.bincount(labels, minlength=2), 1)
    return [(np.log(count[1] / total[1] + 0.01) - np.log(count[0] / total[0] + 0.01)).astype(np.float32) for count in counts]


class Model(NamedTuple):
    evidence: list[np.ndarray]
    weights: dict[str, np.ndarray]


def train(texts: list[str], labels: np.ndarray) -> Model:
    """Fit evidence and network to texts labelled 0 or 1.

    Each half of the texts trains the network with evidence from the other half, so it learns
    how far evidence from other texts can be trusted.
    """
    weights = gru.initial(1 + 2 * len(GRAMS), HIDDEN)
    if len(set(labels.tolist())) < 2:
        return Model([np.zeros(1 << SLOT_BITS, np.float32)] * (1 + len(GRAMS)), weights)
    by_label = np.argsort(labels, kind="stable")
    labels_of = [labels[by_label[k::2]] for k in (0, 1)]
    halves = [words_of(pa.array([texts[at] for at in by_label[k::2]], pa.string())) for k in (0, 1)]
    evidence = [weigh_evidence(words, own) for words, own in zip(halves, labels_of)]
    tables = [inputs(words.distinct, evidence[1 - k]) for k, words in enumerate(halves)]
    adam, highest = gru.Adam(weights, rate=0.02), {}
    for turn in range(ROUNDS):
        for k, (words, table) in enumerate(zip(halves, tables)):
            if turn & (turn - 1) == 0:  # turns 0, 1, 2, 4, 8, ...
                _, best, (places, mask, _) = text_scores(words, table, weights)
                highest[k] = table[words.numbers[places[:, best]]], mask[:, best]
            own = labels_of[k]
            importance = np.where(own == 1, max(1, (own == 0).sum()) / max(1, (own == 1).sum()), 1.0) ** 0.5
            adam.step(gru.gradients(*highest[k], own, weights, importance))
    return Model(weigh_evidence(words_of(pa.array(texts, pa.string())), labels), weights)


def training_texts(documents: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Texts and labels of up to ``TRAINING_TEXTS`` documents per label, chosen by a hash of their ids.

    Texts that would take a label beyond ``TRAINING_BYTES`` are left out.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("label"))
    ranked = [known.where(F.col("label") == label).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_TEXTS) for label in (0, 1)]
    texts = documents.select("doc_id", "text")
    found = texts.join(F.broadcast(ranked[0].union(ranked[1])), F.col("doc_id") == F.col("labelled_id"))
    so_far = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.sum(F.octet_length("text")).over(so_far), F.lit(0))
    rows = found.withColumn("size", size).where(F.col("size") <= TRAINING_BYTES).select("doc_id", "text", "label").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return rows["text"].fillna("").tolist(), rows["label"].to_numpy(np.int64)


def score_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of every document, after training on ``labels`` (doc_id, toxic).

    Scores lie between 0 and 1 and depend on nothing but the text. NULL and empty texts have
    no words and get the score of an empty window. Labels other than 0 and 1 are ignored; with
    only one label present all scores are equal. Repeated rows are scored one by one; further
    columns of ``documents`` are ignored, whatever their names.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(*training_texts(documents, labels)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column("text"))
            found = text_scores(words, inputs(words.distinct, model.value.evidence), model.value.weights)[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.astype(np.float64))], ["doc_id", "score"])

    return map_texts(documents.select("doc_id", "text"), score, "doc_id long, score double")
