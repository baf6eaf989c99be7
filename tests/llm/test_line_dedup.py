import random

from pyspark.sql import functions as F

from meteoflow.llm import line_dedup
from tests.llm.rows import ODD, documents, sentence, text


def test_lines_join_to_the_text(spark):
    texts = [*ODD, text(1, 30), "a. b.\n\nc! d? e", "\n\n\n"]
    joined = F.array_join(line_dedup.lines(F.col("text")), "")
    assert [row[0] for row in documents(spark, texts).orderBy("doc_id").select(joined).collect()] == texts


def test_shared_passage_stays_once(spark):
    passage = text(50, 12)
    texts = [f"{text(k, 4)}\n{passage}\n{text(20 + k, 4)}" for k in range(6)] + [text(70, 9), *ODD]
    cut = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in cut[:1]] == texts[:1] and [row.text for row in cut[6:]] == texts[6:]
    for k in range(1, 6):
        assert cut[k].removed_bytes > 0.5 * len(passage.encode())
        assert cut[k].text.startswith(text(k, 4)[:100]) and cut[k].text.endswith(text(20 + k, 4)[-100:])


def test_passages_of_just_over_fifty_words_go_wherever_they_are_pasted(spark):
    passages = ["\n".join(sentence(7000 + 10 * k + line, 13) for line in range(4)) + "\n" for k in range(30)]
    passages += [sentence(8000, 52) + "\n", "Ah. No. So. " * 2 + sentence(8001, 46) + "\nEnd.\n"]
    around = [(f"{text(100 + k, 3)}\n", text(300 + k, 3)) for k in range(2 * len(passages))]
    texts = [f"{before}{passages[k % len(passages)]}{after}" for k, (before, after) in enumerate(around)]
    cut = [row.text for row in line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert cut[len(passages) :] == [before + after for before, after in around[len(passages) :]]
    assert all(passage in body for passage, body in zip(passages, cut))


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(documents(spark, [None]).limit(0)).count() == 0


def test_no_passage_is_left_twice_and_nothing_else_goes(spark):
    """Documents mixed from own and shared passages, against all runs of words of all texts."""
    draw, size = random.Random(11), 50
    shared = [" ".join(sentence(20000 + 100 * k + line, 9) for line in range(draw.randint(6, 12))) for k in range(12)]
    texts = []
    for k in range(60):
        parts = [text(500 + 3 * k + part, draw.randint(1, 4)) for part in range(3)]
        for passage in draw.sample(shared, draw.randint(0, 2)):
            parts.insert(draw.randint(0, len(parts)), passage)
        texts.append(" ".join(parts))
    # Copies with a few replaced words.
    for k in range(20):
        words = texts[k].split(" ")
        for _ in range(3):
            words[draw.randrange(len(words))] = "replaced"
        texts.append(" ".join(words))
    cut = [row.text for row in line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    runs = lambda body, size: {tuple(words[k : k + size]) for words in [body.split()] for k in range(len(words) - size + 1)}
    seen, before = set(), set()
    for body, left in zip(texts, cut):
        assert not runs(left, size) & seen
        seen |= runs(left, size)
        # Short runs found nowhere before stay.
        assert set(left.split()) >= {word for word in body.split() if (word,) not in before}
        before |= runs(body, 1)
    assert all(any(passage in left for left in cut) for passage in shared if any(passage in body for body in texts))


def test_copies_go_and_own_texts_stay(spark):
    changed = text(1, 20).split(" ")
    changed[30] = changed[90] = "replaced"
    texts = [text(1, 20), text(2, 20), text(1, 20), " ".join(changed), f"{text(3, 20)}\n{text(2, 6)}\n", *ODD[:4]]
    frame = documents(spark, texts)
    kept = line_dedup.drop_copies(frame)
    assert kept.columns == frame.columns
    assert {row.doc_id: row.text for row in kept.collect()} == {0: texts[0], 1: texts[1], 4: f"{text(3, 20)}\n", **{5 + k: body for k, body in enumerate(ODD[:4])}}


def test_runs_on_its_own_result(spark):
    once = line_dedup.remove_repeated_lines(documents(spark, [text(1), text(1), None]))
    twice = line_dedup.remove_repeated_lines(once)
    assert twice.columns == once.columns and [row.removed_bytes for row in twice.collect()] == [0] * 3
