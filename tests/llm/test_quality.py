import re
from collections import Counter

from meteoflow.llm import quality
from tests.llm.rows import ODD, documents, sentence, text


def expected(body):
    words = re.findall(r"[^\x20\x09-\x0D]+", body or "")
    runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    covered = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
    lines = [line for line in (body or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", body or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark):
    repeated = sentence(1, 9)
    texts = [*ODD, text(1), f"{repeated} {repeated} {sentence(2)}", f"a #b\na #b\n{text(3)}", "a b c d e f g h " * 3]
    found = {row.doc_id: row for row in quality.measure(documents(spark, texts)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(found[k][name] for name in names) for k in range(len(texts))] == list(map(expected, texts))


def test_thresholds_follow_the_group(spark):
    clean, noisy = [text(k) for k in range(60)], text(99).replace(" ", " ### ")
    judged = {row.doc_id: row for row in quality.judge(documents(spark, [*clean, noisy, *ODD])).collect()}
    assert all(judged[k].kept for k in range(60))
    assert not judged[60].kept and not judged[60].base_failed
    assert all(judged[k].base_failed and not judged[k].kept for k in range(61, 61 + len(ODD) - 2))


def test_keeps_columns_and_empty_tables(spark):
    frame = documents(spark, [text(1), None])
    kept = quality.keep_good(frame)
    assert kept.columns == frame.columns and [row.doc_id for row in kept.collect()] == [0]
    assert quality.judge(frame.limit(0)).count() == 0


def test_fences_are_quantiles_and_don_t_depend_on_partitions(spark):
    texts = [text(k, 3 + k % 5).replace(" ", " # ", k % 7) for k in range(400)]
    measured = quality.measure(documents(spark, texts).union(documents(spark, texts[:1]))).cache()
    found = [{tuple(row[:2]): row.fence for row in quality.fences(measured.repartition(parts)).collect()} for parts in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == 4
    for (lang, source), fence in found[0].items():
        own = measured.where(measured.lang.eqNullSafe(lang) & measured.source.eqNullSafe(source)).collect()
        own = own if len(own) >= quality.MIN_GROUP else measured.where(measured.lang.eqNullSafe(lang)).collect()
        values = sorted(row.word_chars / row.n_words for row in own)
        low, high = (values[-(-k * len(values) // 4) - 1] for k in (1, 3))
        assert abs(fence["mean_word_length"] / (high + 3 * max(high - low, 0.75)) - 1) < 0.08
