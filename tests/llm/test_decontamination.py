import random
import time

import numpy as np
import pyarrow as pa

from meteoflow.llm import decontamination
from meteoflow.llm.word_hashes import word_hashes
from tests.llm.rows import ODD, documents, sentence, text


def test_finds_items_despite_replaced_words(spark):
    items = [sentence(900 + k, 40) for k in range(3)]
    changed = items[1].split()
    changed[6] = changed[17] = changed[29] = "replaced"
    texts = [text(1), f"{text(2)} {items[0]} {text(3)}", f"{text(4)}\n{' '.join(changed).upper()}", " ".join(items[2].split()[:7]), *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (7, None), (8, ""), (9, "one")], "item_id long, text string")
    frame = documents(spark, texts)
    found = {(row.doc_id, row.item_id): row.n_words for row in decontamination.find_overlaps(frame, benchmark).collect()}
    assert found == {(1, 0): 40, (2, 1): 37}
    kept = decontamination.remove_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and {row.doc_id for row in kept.collect()} == set(range(len(texts))) - {1, 2}
    assert decontamination.find_overlaps(frame, benchmark.limit(0)).count() == 0
    assert decontamination.find_overlaps(frame.limit(0), benchmark).count() == 0


def test_whole_items_count_when_replaced_words_split_them(spark):
    items = [sentence(950 + k, words) for k, words in enumerate((18, 40, 40))]
    places = [(8, 12), range(4, 40, 5), range(2, 40, 3)]
    changed = [" ".join("replaced" if k in at else word for k, word in enumerate(item.split())) for item, at in zip(items, places)]
    frame = documents(spark, [f"{text(5 + k)} {item} {text(9 + k)}" for k, item in enumerate(changed)])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.n_words for row in decontamination.find_overlaps(frame, benchmark).collect()}
    assert found == {(0, 0): 16, (1, 1): 32}


def test_short_items_equal_brute_force(spark):
    """Items of 1 to 13 words, compared with every document at every shift."""
    draw = random.Random(8)
    vocabulary = sorted(set(text(1, 3).replace(".", "").split()))
    items = [draw.choices(vocabulary, k=size) for size in [*range(1, 14)] * 3]
    texts = []
    for k in range(150):
        words = draw.choices(vocabulary, k=draw.randint(0, 60))
        item = list(draw.choice(items))
        for _ in range(draw.randint(0, 3)):
            item[draw.randrange(len(item))] = "replaced"
        at = draw.randint(0, len(words))
        texts.append(words[:at] + item + words[at:])

    def most(document, item):
        best, size = 0, len(item)
        for shift in range(1 - size, len(document)):
            equal = [0 <= shift + k < len(document) and document[shift + k] == word for k, word in enumerate(item)]
            runs = (sum(equal[a:b]) for a in range(size) for b in range(a + 1, size + 1) if 5 * sum(equal[a:b]) >= 4 * (b - a))
            best = max([best, *runs])
        return best

    least = [99 if len(item) < 3 else len(item) if len(item) < 8 else -(-4 * len(item) // 5) for item in items]
    expected = {(d, i): same for d, document in enumerate(texts) for i, item in enumerate(items) if (same := most(document, item)) >= least[i]}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    frame = documents(spark, map(" ".join, texts))
    found = decontamination.find_overlaps(frame, benchmark).collect()
    assert len(expected) > 50 and {(row.doc_id, row.item_id): row.n_words for row in found} == expected
    kept = {row.doc_id for row in decontamination.remove_contaminated(frame, benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for (d, _), same in expected.items() if same >= 5}


def test_equal_words_take_little_time():
    index = decontamination.build_index([(1, "la " * 60), (2, "la " * 9)])
    words, starts = word_hashes(pa.array(["la " * 40_000, "la " * 59]), bare=True)
    begin = time.process_time()
    found = decontamination.overlaps(index, words, np.asarray(starts))
    assert {row[:3] for row in found} == {(0, 0, 60), (0, 1, 9), (1, 0, 59), (1, 1, 9)}
    assert time.process_time() - begin < 10
