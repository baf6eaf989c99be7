import math
import random
import re
from collections import Counter

import pytest

from meteoflow.llm import lexical_search
from tests.llm.rows import ODD, documents, text


def terms(body):
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), body or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(texts, items, top):
    counts = [Counter(terms(body)) for body in texts]
    filled, length = sum(map(bool, counts)), sum(sum(found.values()) for found in counts)
    held = Counter(term for found in counts for term in found)
    result = []
    for item, query in items.items():
        weight = {term: math.floor(1000 * math.log((2 * filled + 2) / (2 * held[term] + 1))) for term in set(terms(query))}
        scores = []
        for doc, found in enumerate(counts):
            norm = 50 + 50 * sum(found.values()) * filled // length
            scores.append((-sum(w * (10**9 * found[term] // (1000 * found[term] + 20 * norm)) for term, w in weight.items() if found[term]), doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(result)


@pytest.mark.parametrize(("top", "grid"), [(5, 16), (50, 8192), (1000, 100)])
def test_ranks_equal_brute_force(spark, monkeypatch, top, grid):
    monkeypatch.setattr(lexical_search, "GRID_DOCUMENTS", grid)
    monkeypatch.setattr(lexical_search, "OPENED", 8)
    draw = random.Random(6)
    words = text(1, 12).split()
    texts = [" ".join(draw.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=draw.randint(1, 120))) for _ in range(300)]
    texts += [*texts[:40], *ODD]
    items = {k: " ".join(draw.choices(words, k=12)) for k in range(12)} | {20: "one, ONE日本 é日本🙂 a", 21: "... ???", 22: "unheard-of", 23: ""}
    queries = spark.createDataFrame([*items.items(), (24, None), (3, items[3])], "item_id long, text string")
    found = lexical_search.rank_documents(documents(spark, texts), queries, top).collect()
    assert sorted(map(tuple, found)) == brute_force(texts, items, top)


def test_empty_tables(spark):
    frame = documents(spark, [text(1), None])
    queries = spark.createDataFrame([(1, text(1))], "item_id long, text string")
    assert lexical_search.rank_documents(frame, queries.limit(0)).count() == 0
    assert lexical_search.rank_documents(frame.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(frame.where("text is null"), queries).count() == 0
    assert [row["rank"] for row in lexical_search.rank_documents(frame.union(frame), queries).collect()] == [1, 2]
