"""Token counts and ids against the public tokenizer libraries."""

import os
import random

import pytest

from meteoflow.llm import bpe, token_counts
from meteoflow.llm.queries import BYTE_VOCABULARY, PIECE_MODEL, tokenizer_file
from tests.llm.rows import ODD, documents, text

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
PARTS = [*" \n\t'sdlm.,!?<|>ABCabc123éß日🙂　▁_-", "<|endoftext|>", " the", "ing", "'ll", "  ", "aaaa", "</s>"]


def texts():
    draw = random.Random(5)
    return [*ODD, text(1, 40), *["".join(draw.choices(PARTS, k=draw.randint(1, 50))) for _ in range(300)]]


def test_ids_and_decoded_texts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file(BYTE_VOCABULARY)
    library, bodies = Tokenizer.from_file(path), texts()
    coded = bpe.encode_documents(documents(spark, bodies), path, decode=True)
    expected = [library.encode(body or "", add_special_tokens=False).ids for body in bodies]
    rows = coded.orderBy("doc_id").collect()
    assert [list(memoryview(bytes(row.ids)).cast("I")) for row in rows] == expected
    assert [row.decoded for row in rows] == [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert {row.doc_id: row.text for row in bpe.decode_documents(coded, path).collect()} == {row.doc_id: row.decoded for row in rows}


def test_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path, bodies = tokenizer_file(PIECE_MODEL), texts()
    library = SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(documents(spark, bodies), path).orderBy("doc_id").collect()
    assert [(row.n_bytes, row.n_tokens) for row in rows] == [(len((body or "").encode()), len(library.encode(body or ""))) for body in bodies]
    assert token_counts.count_tokens(documents(spark, bodies).limit(0), path).count() == 0
