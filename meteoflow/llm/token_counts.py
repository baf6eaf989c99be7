"""Token counts of whole texts under a sentencepiece BPE model.

A text falls into pre-tokens that no piece of the vocabulary spans, so its token count is
the sum of theirs. The lengths of frequent pre-tokens are broadcast in one small table; each
worker encodes the others once and caches them. The table comes from a small sample of texts
and only saves time: counts are exact whatever it holds. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.arrow import map_texts

# A line feed, or spaces with what follows them up to the next space or line feed.
PRE_TOKEN = re.compile("\n| *[^ \n]+| +")
SPACE_MARK = "▁"
# Frequent pre-tokens in the broadcast table.
FREQUENT = 20_000
# They are learnt from about this many texts, none of them longer than this.
SAMPLE_TEXTS = 4_000
SAMPLE_TEXT_BYTES = 10_000
# Pre-tokens a worker holds before it forgets the rarer ones.
CACHED = 400_000


def pre_tokens(text: str) -> list[str]:
    """Split ``text``, after the leading space that the model adds, at places no piece spans."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " ")) if text else []


class Lengths(dict):
    """Token counts by pre-token, encoding and keeping those not seen before."""

    def __init__(self, model: str, known: dict[str, int]):
        from sentencepiece import SentencePieceProcessor

        super().__init__(known)
        self.known = known
        self.encode = SentencePieceProcessor(model_file=model).encode

    def __missing__(self, token: str) -> int:
        # The model puts a space before any text. That stands for a token's own first space;
        # before other tokens, a line feed and the space are encoded too and taken off.
        length = len(self.encode(token[1:])) if token[0] == " " and len(token) > 1 else len(self.encode("\n" + token)) - 2
        self[token] = length
        return length

    def trim(self) -> None:
        if len(self) > CACHED:
            self.clear()
            self.update(self.known)


def frequent_pre_tokens(documents: DataFrame) -> list[str]:
    """The most frequent pre-tokens of a sample of texts chosen by a hash of their ids, at most ``FREQUENT``."""
    share = max(1, documents.count() // SAMPLE_TEXTS)
    sample = documents.where((F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0) & (F.octet_length("text") <= SAMPLE_TEXT_BYTES))
    seen = Counter(token for row in sample.select("text").take(2 * SAMPLE_TEXTS) for token in pre_tokens(row.text))
    return [token for token, _ in seen.most_common(FREQUENT)]


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document.

    ``model`` is the path of a sentencepiece BPE model, readable on every worker. Counts
    equal the library's for the whole text without begin, end or added tokens. A NULL text
    counts as empty. Repeated rows are counted one by one.
    """
    encoder = Lengths(model, {})
    table = documents.sparkSession.sparkContext.broadcast({token: encoder[token] for token in frequent_pre_tokens(documents)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths(model, table.value)
        for batch in batches:
            texts = batch.column("text")
            counts = [sum(map(lengths.__getitem__, pre_tokens(text or ""))) for text in texts.to_pylist()]
            lengths.trim()
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return map_texts(documents.select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long")
