"""Quality rules whose thresholds follow each language's and source's own documents.

Fixed cutoffs misjudge languages with long words or sources with many lists. Here every
document's measures are summarised in mergeable quantile sketches per language and source,
an upper fence is read from each sketch, and documents beyond a fence of their own group
are rejected. A sketch counts values in logarithmic buckets that are the same everywhere, so
sketches merge by adding counts and equal documents always give equal fences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.columns import bind, without, words
from meteoflow.llm.row_filter import without_keys
from meteoflow.llm.storage import stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Measures and the smallest spread their fences assume. A measure that is almost always
# zero has no spread of its own; the floor keeps single occurrences from failing a text.
MEASURES = {
    "symbols_per_word": 0.05,
    "marks_per_word": 0.1,
    "upper_share": 0.05,
    "mean_word_length": 0.75,
    "repeated_line_share": 0.15,
}
# Buckets grow by this factor: quantiles are right to within one hundredth of their value.
BUCKET_GROWTH = 1.02
# Bucket of the value zero, below all others.
ZERO = -100_000
# A fence lies this many interquartile ranges above the third quartile.
FENCE_SPREADS = 3.0
# Groups with fewer documents use the merged sketches of their language, or of all.
MIN_GROUP = 100


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside ``window``-word runs that occur at least twice in ``tokens``.

    Runs are compared by 64-bit hashes. A word counts once, however many runs hold it, and
    the first occurrence counts too.
    """

    def covered(starts: Column) -> Column:
        gap = lambda start, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1), start + window) - start)
        return F.aggregate(F.transform(starts, gap), F.lit(0), lambda total, n: total + n)

    def repeats(ranked: Column) -> Column:
        same = lambda run, other: F.coalesce(F.get(ranked, other)["run"] == run["run"], F.lit(False))
        twice = F.filter(ranked, lambda run, k: same(run, k - 1) | same(run, k + 1))
        return bind(F.sort_array(F.transform(twice, lambda run: run["start"])), covered)

    def count(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda run, k: F.struct(run.alias("run"), k.alias("start"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), bind(ranked, repeats)).otherwise(0)

    def joined(hashes: Column, width: int) -> Column:
        """Hashes of all ``window``-word runs from hashes of ``width``-word runs, by doubling."""
        if width == window:
            return count(hashes)
        step = min(width, window - width)
        pairs = lambda run, k: F.xxhash64(run, F.get(hashes, k + step))
        longer = F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - step), pairs)
        return bind(longer, lambda runs: joined(runs, width + step))

    hashed = F.transform(tokens, lambda word: F.xxhash64(word))
    return F.when(F.size(tokens) > window, bind(hashed, lambda hashes: joined(hashes, 1))).otherwise(0)


def measure(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, one row per document.

    A NULL text has no words. Columns: doc_id, lang, source, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, n_lines, n_upper, n_marks.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    special = F.regexp_replace(text, f"[^{SYMBOLS}!?]+", "")
    split = documents.select(
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        words(text).alias("tokens"),
        lines.alias("lines"),
        special.alias("special"),
    )
    long = lambda column: column.cast("long")
    return split.select(
        "doc_id",
        "lang",
        "source",
        long(F.size("tokens")).alias("n_words"),
        long(F.length(F.array_join("tokens", ""))).alias("word_chars"),
        long(F.length(without(F.col("special"), "!?"))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(repeated_words(F.col("tokens"))).alias("n_repeat_words"),
        long(F.size("lines")).alias("n_lines"),
        long(F.length(F.regexp_replace("text", "[^\\p{Lu}]+", ""))).alias("n_upper"),
        long(F.length(without(F.col("special"), SYMBOLS))).alias("n_marks"),
    )


def base_failed() -> Column:
    """Too short, or more than 30 % of the words repeat within the text."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _ratios() -> dict[str, Column]:
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "mean_word_length": per("word_chars", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
    }


def sketches(measured: DataFrame) -> DataFrame:
    """How many documents have a measure in each bucket: lang, source, measure, bucket and n.

    Documents that fail the base rules don't count.
    """
    bucket = lambda value: F.when(value > 0, F.ceil(F.ln(value) / F.ln(F.lit(BUCKET_GROWTH))).cast("int")).otherwise(ZERO)
    values = F.array(*[F.struct(F.lit(name).alias("measure"), bucket(value).alias("bucket")) for name, value in _ratios().items()])
    each = measured.where(~base_failed()).select("lang", "source", F.explode(values).alias("value")).select("lang", "source", "value.*")
    return each.groupBy(*each.columns).agg(F.count("*").alias("n"))


def _read_fences(counts: DataFrame, keys: list[str], level: str, least: int) -> DataFrame:
    """Fences of all measures per ``keys`` as a struct named ``level``, NULL for fewer than ``least`` documents."""
    merged = counts.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    ranked = merged.withColumn("total", F.sum("n").over(group)).withColumn("below", F.sum("n").over(group.orderBy("bucket")))
    quartile = lambda k: F.min(F.when(4 * F.col("below") >= k * F.col("total"), F.col("bucket")))
    value = lambda bucket: F.when(bucket == ZERO, 0.0).otherwise(F.pow(F.lit(BUCKET_GROWTH), bucket - 0.5))
    read = ranked.groupBy(*keys, "measure").agg(value(quartile(1)).alias("low"), value(quartile(3)).alias("high"), F.max("total").alias("total"))
    floor = F.element_at(F.create_map(*[F.lit(part) for item in MEASURES.items() for part in item]), F.col("measure"))
    fence = F.col("high") + FENCE_SPREADS * F.greatest(F.col("high") - F.col("low"), floor)
    each = [F.max(F.when(F.col("measure") == name, F.col("fence"))).alias(name) for name in MEASURES]
    return read.withColumn("fence", fence).groupBy(*keys).agg(F.when(F.max("total") >= least, F.struct(*each)).alias(level))


def fences(measured: DataFrame) -> DataFrame:
    """Upper fence of every measure per language and source.

    Sketches are built per (lang, source) over all documents that pass the base rules and
    merged upwards, so each language and the whole corpus are summarised without another
    pass. A group with fewer than ``MIN_GROUP`` documents takes its language's fences, and a
    language with fewer takes the corpus's.
    """
    counts = stored(sketches(measured), "quality-sketches").withColumn("one", F.lit(1))
    own = _read_fences(counts, ["one", "lang", "source"], "own", MIN_GROUP)
    language = _read_fences(counts, ["lang"], "language", MIN_GROUP)
    everything = _read_fences(counts, ["one"], "all", 1)
    joined = own.join(language, own["lang"].eqNullSafe(language["lang"]), "left").select("one", own["lang"], "source", "own", "language")
    return joined.join(everything, "one").select("lang", "source", F.coalesce("own", "language", "all").alias("fence"))


def judge(documents: DataFrame) -> DataFrame:
    """Measure every document and decide which to keep.

    Adds base_failed and kept to the columns of :func:`measure`. A document is kept when it
    passes the base rules and none of its measures lies above its group's fence. NULL
    languages and sources form groups of their own. An empty table gives an empty result.
    """
    measured = stored(measure(documents), "quality-measures")
    limits = fences(measured).withColumnsRenamed({"lang": "fence_lang", "source": "fence_source"})
    same = measured["lang"].eqNullSafe(limits["fence_lang"]) & measured["source"].eqNullSafe(limits["fence_source"])
    beyond = reduce(lambda a, b: a | b, [column > F.col("fence")[name] for name, column in _ratios().items()])
    return (
        measured.join(limits, same, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False)))
        .drop("fence", "fence_lang", "fence_source")
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose texts pass the quality rules, columns unchanged."""
    rejected = stored(judge(documents).where("not kept").select("doc_id"), "quality-rejected")
    return without_keys(documents, rejected)
