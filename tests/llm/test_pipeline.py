import os

import pytest

import corpus_pipeline
from tests.llm.rows import documents, sentence, text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stages_keep_columns_and_shrink(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    count = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    encoded = corpus_pipeline.run(spark, small)
    assert 0 < encoded.count() < count and encoded.where("n_tokens is null").count() == 0


def test_one_of_each_group_of_copies_stays(spark, workdir):
    own = [text(k, 12) for k in range(30)]
    changed = own[3].split(" ")
    changed[25] = changed[70] = "replaced"
    leak = f"{text(90, 8)} {sentence(950, 40)} {text(91, 8)}"
    frame = documents(spark, [*own, own[1], own[1], own[2], " ".join(changed), leak, None, ""])
    spark.createDataFrame([(1, sentence(950, 40))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, workdir)
    assert {row.doc_id: row.text for row in frame.collect()} == dict(enumerate(own))


def test_stages_take_empty_tables(spark, workdir):
    frame = documents(spark, [None]).limit(0)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, frame, workdir).count() == 0
