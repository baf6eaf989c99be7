import random
import re

import pytest

from meteoflow.llm import similarity_join
from tests.llm.rows import ODD, documents, sentence, text


def brute_force(texts, width, percent):
    sets = []
    for body in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b in range(a):
            if left and 100 * len(left & sets[b]) >= percent * len(left | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if value == high else value for value in label]
    return [(k, len(found), label[k]) for k, found in enumerate(sets)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    draw, texts = random.Random(3), [*ODD, sentence(7, 2), sentence(7, 2).upper()]
    for group in range(8):
        words = text(group, 8).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    found = similarity_join.similar_groups(documents(spark, texts), width, percent).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == brute_force(texts, width, percent)


def test_keeps_one_and_takes_empty_tables(spark):
    frame = documents(spark, [text(1), text(2), text(1), None, None])
    kept = similarity_join.keep_one_of_each(frame)
    assert kept.columns == frame.columns and sorted(row.doc_id for row in kept.collect()) == [0, 1, 3, 4]
    assert similarity_join.similar_groups(frame.limit(0)).count() == 0


def test_components_meet_each_other_but_not_themselves(spark):
    rows = [(doc, token, component) for token in (1, 2, 3) for doc, component in enumerate([5] * 40 + [7, 7, 9, 12, 30][: 2 * token - 1])]
    rows += [(doc, 4, 5) for doc in range(40)]
    met = similarity_join.across_components(spark.createDataFrame(rows, "doc_id long, token long, component long"))
    found = sorted((row.token, row.left_doc_id, row.right_doc_id) for row in met.collect())
    pairs = [(t, a, b) for a, t, one in rows for b, u, other in rows if t == u and one < other]
    assert found == sorted(pairs)
