"""One ready-to-run job per operator: each takes a session and the folder of the corpus tables.

Jobs that tokenize take the folder of the tokenizer files, by default the one that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (
    bpe,
    decontamination,
    filter_audit,
    lexical_search,
    line_dedup,
    personal_data,
    quality,
    sharding,
    similarity_join,
    token_counts,
    toxicity,
    url_filter,
)
from meteoflow.sources.tables import load_table

# Verdict, host and path prefix; the longest rule that fits a page decides.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SHARDS = 40
CONTEXT_TOKENS = 4096
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item repeated in a document: doc_id, item_id and the stretch of words."""
    return decontamination.find_overlaps(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def count_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(load_table(spark, root, "documents"), tokenizer_file(PIECE_MODEL, tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document.

    One labelled document in five, chosen by its id's checksum, is held out from training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = load_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out)
    scored = toxicity.score_texts(load_table(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every crawled page: page_id, host, path, rule, verdict, component."""
    pages = load_table(spark, root, "pages", ["page_id", "url", "html"])
    return url_filter.judge_pages(pages.select("page_id", "url"), url_filter.alias_links(pages), URL_RULES)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document under the adaptive quality rules."""
    return quality.judge(load_table(spark, root, "documents"))


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with passages that repeat earlier ones removed."""
    return line_dedup.remove_repeated_lines(load_table(spark, root, "documents"))


def group_similar(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document among those that share 90 % of their three-word shingles."""
    return similarity_join.similar_groups(load_table(spark, root, "documents"), width=3, percent=90)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard, place and size of every document, in shards of nearly equal bytes."""
    return sharding.shard_records(load_table(spark, root, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def code_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_documents(load_table(spark, root, "documents"), tokenizer_file(BYTE_VOCABULARY, tokenizers), decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best: item_id, rank, doc_id, score."""
    return lexical_search.rank_documents(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"), 50)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: how much of each form, and all spans as kind:start:end.

    The digest covers the spans told by their form alone.
    """
    found = personal_data.find_personal_data(load_table(spark, root, "documents"))
    formed = F.filter("spans", lambda span: span["kind"].isin(*personal_data.FORMS))
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    count = lambda form: F.size(F.filter("spans", lambda span: span["kind"] == form)).cast("long").alias(f"n_{form}")
    return found.select("doc_id", *map(count, personal_data.FORMS), F.sha2(written(formed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove at each step under every order of applying them, per language."""
    return filter_audit.audit_filters(load_table(spark, root, "documents", ["doc_id", "text", "lang"]), load_table(spark, root, "labels"))
