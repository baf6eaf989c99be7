import re
from itertools import permutations

from meteoflow.llm import filter_audit
from tests.llm.rows import ODD, documents, text


def failed(body, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", body)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", body)) > 3 * len(body),
        "D": bool(re.search(r"[#$%&*|]", body)),
        "E": body in earlier,
    }


def brute_force(rows, good, toxic):
    """Apply the filters one by one, in every order, to lists of documents."""
    texts, result = [body or "" for _, body, _ in rows], {}
    fails = [failed(body, texts[:k]) for k, body in enumerate(texts)]
    for part in {lang or "" for _, _, lang in rows}:
        own, found = [k for k, (_, _, lang) in enumerate(rows) if (lang or "") == part], {}
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [k for k in left if fails[k][letter]]
                kept = [k for k in left if not fails[k][letter]]
                redundant = sum(fails[k][letter] for k in own) - len(gone)
                unique = sum(fails[k][letter] and sum(fails[k].values()) == 1 for k in own)
                found["".join(order), step] = [len(kept), len(gone), redundant, unique, len(good & set(gone)), len(toxic & set(gone))]
                left = kept
        for (order, step), counts in found.items():
            shapley = sum(other[1] for (name, at), other in found.items() if name[at - 1] == order[step - 1])
            result[part, order, step] = (*counts, shapley)
    return result


def test_every_order_equals_brute_force(spark):
    long = [text(k, 18) for k in range(12)]
    texts = [*ODD, *long, *long[:4], long[5] + " #", "Ab " * 250, text(40, 2).upper(), long[6].upper(), long[7] + "*"]
    frame = documents(spark, texts)
    good, toxic = {1, 8, 9, 21, 24}, {3, 9, 22}
    labels = spark.createDataFrame(
        [(k, int(k in good), int(k in toxic)) for k in range(26)] + [(9, 0, None), (999, 1, 1)], "doc_id long, quality int, toxic int"
    )
    rows = filter_audit.audit_filters(frame, labels).collect()
    found = {(row.part, row.filter_order, row.step): tuple(row[3:]) for row in rows}
    assert len(rows) == len(found)
    assert found == brute_force([(row.doc_id, row.text, row.lang) for row in frame.orderBy("doc_id").collect()], good, toxic)
    assert filter_audit.audit_filters(frame, labels.limit(0)).count() == len(rows)
    assert filter_audit.audit_filters(frame.limit(0), labels).count() == 0


def test_repeated_rows_are_no_copies_of_each_other(spark):
    frame = documents(spark, [text(1)])
    masks = filter_audit.failure_masks(frame.union(frame)).collect()
    assert len(masks) == 2 and not any(row["mask"] & 16 for row in masks)
