"""Token ids equal those of another library with the same ranks, and decode to the same text."""

import hashlib
import os
import random

import pytest
import tiktoken

from cinelift.llm import byte_bpe
from tests.llm.rows import SCHEMA, odd_documents, prose

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(VOCABULARY)


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts() -> list[str]:
    r = random.Random(5)
    signs = "abcdefghij eoain  \n\t\r\x85\xa0 'sré中😀\x00\x1f1239!?ABC<|endoftext|>'re'LL"
    some = ["".join(r.choice(signs) for _ in range(r.randint(0, 80))) for _ in range(3000)]
    return some + ["", " ", "\n\n  x", "ab" * 50_000, "9" * 20_000, " " * 20_000 + "a", prose(1, 20_000)]


def test_ids_and_round_trip(spark, ranks, reference):
    rows = list(enumerate(texts()))
    model = byte_bpe.serialised_model(ranks)
    got = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(rows, "doc_id bigint, text string"), model), model).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.ids == reference.encode_ordinary(rows[r.doc_id][1])
        assert bytes(r.bytes) == rows[r.doc_id][1].encode()


def test_every_token_of_the_vocabulary_is_one_id(ranks):
    encoder = byte_bpe.SentencePieceProcessor(model_proto=byte_bpe.serialised_model(ranks))
    tokens = list(ranks)
    assert encoder.encode([byte_bpe._mapped(t) for t in tokens]) == [[ranks[t]] for t in tokens]


def test_forgetting_words_changes_nothing(ranks, monkeypatch):
    model = byte_bpe.serialised_model(ranks)
    want = [byte_bpe.Encoder(model).encode(t) for t in texts()[:300]]
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 20)
    encoder = byte_bpe.Encoder(model)
    assert [encoder.encode(t) for t in texts()[:300]] == want


def test_rows_without_ids_decode_to_nothing_between_others(spark, ranks):
    rows = [(1, None), (2, [ranks[b"a"], ranks[b"b"]]), (3, []), (4, [ranks[b"c"]]), (5, None)]
    tokens = spark.createDataFrame(rows, "doc_id bigint, ids array<int>").coalesce(1)
    got = byte_bpe.decode(tokens, byte_bpe.serialised_model(ranks)).collect()
    assert {r.doc_id: bytes(r.bytes) for r in got} == {1: b"", 2: b"ab", 3: b"", 4: b"c", 5: b""}


def test_words_of_earlier_tasks_are_known(ranks):
    """A Python worker that runs several tasks splits and encodes a word once."""
    model = byte_bpe.serialised_model(ranks)
    assert byte_bpe._encoder(model) is byte_bpe._encoder(bytes(bytearray(model)))


def test_incomplete_vocabularies_are_refused(ranks):
    with pytest.raises(ValueError, match="gaps"):
        byte_bpe.serialised_model({b"a": 0, b"b": 2})
    with pytest.raises(ValueError, match="without a token"):
        byte_bpe.serialised_model({b"a": 0})


def test_odd_rows_and_job(spark, ranks, reference, odd):
    model = byte_bpe.serialised_model(ranks)
    docs = odd_documents(spark)
    assert byte_bpe.encode(docs, model).count() == docs.count()
    assert {len(r.ids) for r in byte_bpe.encode(docs, model).where("doc_id < 3").collect()} == {0}
    assert byte_bpe.encode(spark.createDataFrame([], SCHEMA), model).count() == 0
    table = {(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = set()
    for doc_id, text in table:
        ids = reference.encode_ordinary(text)
        want.add((doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest(text.encode())))
    assert {tuple(r) for r in byte_bpe.document_tokens(spark, odd, VOCABULARY).collect()} == want
