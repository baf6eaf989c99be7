"""How text filters interact: what each one removes under every order of applying them.

Every document becomes one bit mask of the filters it fails, and documents with equal masks
are counted together, so the orders are compared on a few dozen cells per language instead
of on texts. A recursive query then extends every prefix of filters by each unused letter,
carries the bits applied so far, and at each level states what that step does to every cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.columns import bind, words
from meteoflow.llm.storage import stored

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_UPPER_PERCENT = 3
SYMBOLS = "[#$%&*|]"
COPY = "E"
LETTERS = "ABCDE"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text only, by letter: true where ``text`` fails."""

    def few_distinct(tokens: Column) -> Column:
        return 100 * F.size(F.array_distinct(tokens)) < MIN_DISTINCT_PERCENT * F.size(tokens)

    return {
        "A": F.size(words(text)) < MIN_WORDS,
        "B": bind(words(text), few_distinct),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_UPPER_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def failure_masks(documents: DataFrame) -> DataFrame:
    """doc_id, part (language) and the mask of failed filters of every document.

    The bit of the k-th letter of ``LETTERS`` is 2^k. A text fails as a copy when a smaller
    doc_id has the same text, told by SHA-256. NULL texts count as empty, NULL languages as
    the part with the empty name. Rows that share a doc_id and a text are no copies of each
    other.
    """
    text = F.coalesce("text", F.lit(""))
    failed = text_failures(text)
    mask = sum(F.when(failed[letter], 1 << LETTERS.index(letter)).otherwise(0) for letter in failed)
    own = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    own = stored(own, "audit-masks")
    # Joined by doc_id as well, so a text that very many documents share isn't gathered in one task.
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 1 << LETTERS.index(COPY)).otherwise(0)
    return own.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask"))


def count_cells(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part and mask, with a row for every mask.

    A document is good (toxic) if any of its rows in ``labels`` has quality (toxic) 1.
    """
    marks = labels.groupBy(F.col("doc_id").alias("label_doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    labelled = masks.join(marks, masks["doc_id"] == marks["label_doc_id"], "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    found = stored(labelled.groupBy("part", "mask").agg(F.count("*").alias("n"), total("good"), total("toxic")), "audit-cells")
    every = found.select("part").distinct().select("part", F.explode(F.sequence(F.lit(0), F.lit((1 << len(LETTERS)) - 1))).alias("mask"))
    return every.join(found, ["part", "mask"], "left").fillna(0, ["n", "good", "toxic"])


def filter_steps(spark: SparkSession) -> DataFrame:
    """What the last filter of every prefix of distinct letters does to documents of each mask.

    Columns: prefix, mask and the 0/1 flags kept, removed, redundant and unique_fails. The size
    depends on the number of filters only.
    """
    letters = ", ".join(f"('{letter}', {1 << k})" for k, letter in enumerate(LETTERS))
    return spark.sql(
        f"""
        WITH RECURSIVE letters(letter, bit) AS (VALUES {letters}),
        steps(prefix, applied, mask, kept, removed, redundant, unique_fails) AS (
            SELECT '', 0, CAST(id AS INT), 1, 0, 0, 0 FROM range({1 << len(LETTERS)})
            UNION ALL
            SELECT
                concat(prefix, letter),
                applied | bit,
                mask,
                CAST(mask & (applied | bit) = 0 AS INT),
                CAST(mask & bit != 0 AND mask & applied = 0 AS INT),
                CAST(mask & bit != 0 AND mask & applied != 0 AS INT),
                CAST(mask = bit AS INT)
            FROM steps JOIN letters ON applied & bit = 0
        )
        SELECT prefix, mask, kept, removed, redundant, unique_fails FROM steps WHERE prefix != ''
        """
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every order, per language.

    ``documents`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic. Returns part,
    filter_order, step (from 1) and the document counts kept (after the step), removed (by it),
    redundant (they fail it but went earlier), unique_fails (they fail it alone), good_lost and
    toxic_lost (removed and labelled so) and shapley (what the step's filter removes, summed over
    all orders). Steps that remove nothing have zeros. No documents give no rows.
    """
    removed = lambda name: F.sum(F.col("removed") * F.col(name))
    cells = count_cells(failure_masks(documents), labels)
    prefixes = cells.join(filter_steps(documents.sparkSession), "mask").groupBy("part", "prefix").agg(
        *[F.sum(F.col(name) * F.col("n")).alias(name) for name in ("kept", "redundant", "unique_fails")],
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        removed("n").alias("removed"),
    )
    prefixes = stored(prefixes, "audit-prefixes")
    orders = prefixes.where(F.length("prefix") == len(LETTERS)).select("part", F.col("prefix").alias("filter_order"))
    steps = orders.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step")).withColumn("prefix", F.expr("left(filter_order, step)"))
    joined = steps.join(prefixes, ["part", "prefix"]).withColumn("letter", F.expr("right(prefix, 1)"))
    totals = joined.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return joined.join(totals, ["part", "letter"]).select("part", "filter_order", "step", *counts)
