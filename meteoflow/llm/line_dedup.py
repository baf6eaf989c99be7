"""Removal of passages that repeat across a corpus: content-defined chunks of lines, then growth.

A rolling hash over neighbouring lines chooses the chunks of two lines to look up: those whose
hash is the smallest around. The choice depends on the lines alone, so a passage has the
same chunks wherever it is pasted. First only chunk hashes travel. For chunks that occur more
than once, the lines around the first place are fetched and compared with the other places line
by line, outwards to the last equal words on both sides.

A line ends after a line break or after a punctuation mark followed by a space, so passages
inside long paragraphs are found as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.columns import bind
from meteoflow.llm.row_filter import split_by_keys
from meteoflow.llm.storage import stored

LINE_END = "(?<=\\n)|(?<=[.,;:!?] )"
CHUNK_LINES = 2
# Of this many runs of lines that begin one after the other at least one is a chunk.
NEIGHBOURS = 3
# A single line is a chunk of its own from this many words, told by the spaces between them.
MIN_WORDS = 50
# Shorter repeats stay: short phrases repeat by chance.
MIN_BYTES = 100
# A document that loses more than this share of its bytes is a copy of others.
MAX_REPEATED = 0.5
# Beyond the last equal line a passage goes on if this many words or more are equal there.
MIN_EDGE_WORDS = 3
# Matches are fetched in stretches of about this many lines.
STRETCH = 256


def lines(text: Column) -> Column:
    """The lines of ``text``; joined they give the text again. An empty text has none."""
    return F.filter(F.split(text, LINE_END), lambda line: line != "")


def chunks(text: Column) -> Column:
    """The chunks of ``text`` as an array of (hash, line), with the number of the first line."""

    def smallest(hashes: Column) -> Column:
        """The runs of lines whose hash is the smallest of ``NEIGHBOURS`` in a row."""

        def chosen(own: Column, k: Column) -> Column:
            below = {step: F.coalesce(own < F.get(hashes, k + step), F.lit(True)) for step in range(1 - NEIGHBOURS, NEIGHBOURS) if step}
            rows = [reduce(Column.__and__, [below[start + n] for n in range(NEIGHBOURS) if start + n]) for start in range(1 - NEIGHBOURS, 1)]
            return F.when(reduce(Column.__or__, rows), F.struct(own.alias("hash"), k.alias("line")))

        return F.filter(F.transform(hashes, chosen), lambda run: run.isNotNull())

    def long_lines(found: Column) -> Column:
        def alone(line: Column, k: Column) -> Column:
            spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
            own = F.struct(F.xxhash64(line, F.lit(1)).alias("hash"), k.alias("line"))
            return F.when(F.octet_length(line) >= 2 * MIN_WORDS - 1, F.when(spaces >= MIN_WORDS - 1, own))

        return F.filter(F.transform(found, alone), lambda line: line.isNotNull())

    def both(found: Column) -> Column:
        run = lambda line, k: F.xxhash64(line, *[F.get(found, k + step) for step in range(1, CHUNK_LINES)])
        rolled = F.transform(F.slice(found, F.lit(1), F.greatest(F.size(found) - CHUNK_LINES + 1, F.lit(0))), run)
        return F.concat(bind(rolled, smallest), long_lines(found))

    return bind(lines(text), both)


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """Stretches of lines that may repeat an earlier place, from chunk hashes alone.

    Returns doc_id, start and end (line numbers, end exclusive), and where the same lines may be
    found first: first_doc_id and first_start. The first place of a chunk is the one with the
    smallest doc_id, then the smallest line number. Chunks at the same distance from their first
    places belong to one stretch. It goes on for as many lines as a passage can without another
    chunk, on both sides.
    """
    found = documents.select("doc_id", F.explode(chunks(F.col("text"))).alias("chunk"))
    found = stored(found.select("doc_id", "chunk.*"), "line-chunks")
    first = found.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("place")).where("n > 1")
    shift = (F.col("line") - F.col("place.line")).alias("shift")
    later = found.join(first, "hash").where(F.struct("doc_id", "line") != F.col("place"))
    stretches = later.groupBy("doc_id", F.col("place.doc_id").alias("first_doc_id"), shift, F.floor(F.col("line") / STRETCH).alias("part")).agg(
        F.greatest(F.min("line") - NEIGHBOURS, "shift", F.lit(0)).alias("start"), (F.max("line") + CHUNK_LINES + NEIGHBOURS).alias("end")
    )
    return stretches.select("doc_id", "start", "end", "first_doc_id", (F.col("start") - F.col("shift")).alias("first_start"))


def fetch_lines(documents: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (doc_id, start, end) with the lines of the documents there."""
    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("places"))
    possible, _ = split_by_keys(documents.select("doc_id", "text"), wanted)

    def cut(found: Column) -> Column:
        return F.transform("places", lambda place: F.struct(place.alias("place"), F.slice(found, place["start"] + 1, place["end"] - place["start"]).alias("lines")))

    return possible.join(wanted, "doc_id").select("doc_id", F.explode(bind(lines(F.col("text")), cut)).alias("cut")).select("doc_id", "cut.place.*", "cut.lines")


def _rest(line: Column, other: Column, after_equal: Column, before_equal: Column) -> Column:
    """What of ``line`` is left without the words it shares with ``other`` next to equal lines."""
    own, others = F.split(line, "(?<= )"), F.split(other, "(?<= )")

    def shared(own: Column, others: Column) -> Column:
        count = F.array_position(F.zip_with(own, others, lambda a, b: a.eqNullSafe(b)), F.lit(False)).cast("int") - 1
        return F.when(count >= MIN_EDGE_WORDS, count).otherwise(0)

    before = F.when(after_equal, shared(own, others)).otherwise(0)
    after = F.when(before_equal, shared(F.reverse(own), F.reverse(others))).otherwise(0)
    return F.array_join(F.slice(own, before + 1, F.greatest(F.size(own) - before - after, F.lit(0))), "")


def _compare(found: Column, match: Column) -> Column:
    """Numbers of the lines that equal those of ``match``, and what is left of the lines at their edges."""
    own = F.slice(found, match["start"] + 1, F.size(match["lines"]))

    def edges(same: Column) -> Column:
        equal = lambda k: F.coalesce(F.get(same, k), F.lit(False))

        def edge(line: Column, k: Column) -> Column:
            rest = _rest(line, F.get(match["lines"], k), equal(k - 1), equal(k + 1))
            return F.when(~equal(k) & (equal(k - 1) | equal(k + 1)), F.struct((match["start"] + k).alias("line"), rest.alias("rest")))

        gone = F.filter(F.transform(same, lambda equal, k: F.when(equal, match["start"] + k)), lambda k: k.isNotNull())
        size = F.octet_length(F.array_join(F.filter(own, lambda line, k: equal(k)), ""))
        whole = F.struct(gone.alias("gone"), F.filter(F.transform(own, edge), lambda edge: edge.isNotNull()).alias("edges"))
        return F.when(size >= MIN_BYTES, whole)

    return bind(F.zip_with(own, match["lines"], lambda a, b: a.eqNullSafe(b)), edges)


def _cut(text: Column, matches: Column) -> Column:
    """``text`` without the lines and words that its ``matches`` confirm."""

    def left(found: Column) -> Column:
        def join(compared: Column) -> Column:
            gone = F.flatten(F.transform(compared, lambda match: match["gone"]))
            edges = F.flatten(F.transform(compared, lambda match: match["edges"]))
            kept = F.array_except(F.sequence(F.lit(0), F.size(found) - 1), gone)

            def body(k: Column) -> Column:
                rests = F.transform(F.filter(edges, lambda edge: edge["line"] == k), lambda edge: F.struct(F.length(edge["rest"]), edge["rest"].alias("rest")))
                return F.coalesce(F.array_min(rests)["rest"], F.get(found, k))

            return F.array_join(F.transform(kept, body), "")

        compared = F.filter(F.transform(matches, lambda match: _compare(found, match)), lambda match: match.isNotNull())
        return F.when(F.size(found) > 0, bind(compared, join)).otherwise(text)

    return bind(lines(text), left)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from their texts, and how much was cut.

    Adds removed_bytes, in place of a column of that name. Every row stays, in a text that loses
    nothing but the repeats; NULL and empty texts come back as they are. A passage stays in its
    first place. A doc_id stands for one text; rows that repeat it are treated alike.
    """
    documents = documents.drop("removed_bytes")
    stretches = stored(repeated_stretches(documents), "line-stretches")
    places = stretches.select(F.col("first_doc_id").alias("doc_id"), F.col("first_start").alias("start"), (F.col("first_start") + F.col("end") - F.col("start")).alias("end"))
    fetched = fetch_lines(documents, places.distinct()).select(
        F.col("doc_id").alias("first_doc_id"), F.col("start").alias("first_start"), (F.col("end") - F.col("start")).alias("size"), "lines"
    )
    matches = (
        stretches.withColumn("size", F.col("end") - F.col("start"))
        .join(fetched, ["first_doc_id", "first_start", "size"])
        .groupBy(F.col("doc_id").alias("match_doc_id"))
        .agg(F.collect_list(F.struct("start", "lines")).alias("matches"))
    )
    possible, rest = split_by_keys(documents, stretches)
    text, found = possible["text"], matches["matches"]
    cut = possible.join(matches, possible["doc_id"] == matches["match_doc_id"], "left").select(
        F.struct(*[possible[name] for name in documents.columns]).alias("row"),
        F.when(found.isNull(), text).otherwise(_cut(text, found)).alias("text"),
    )
    changed = cut.select(
        *[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in documents.columns],
        F.coalesce(F.octet_length("row.text") - F.octet_length("text"), F.lit(0)).alias("removed_bytes"),
    )
    return changed.union(rest.withColumn("removed_bytes", F.lit(0)))


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut, without those that consist mostly of repeats.

    Copies, changed ones too, would otherwise stay as empty texts or scattered words. Columns
    are unchanged; texts without repeats stay as they are, NULL and empty ones too.
    """
    cut = remove_repeated_lines(documents)
    removed = F.col("removed_bytes")
    return cut.where((removed == 0) | (removed <= MAX_REPEATED * (removed + F.octet_length("text")))).select(*documents.columns)
