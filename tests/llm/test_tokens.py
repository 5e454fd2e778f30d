"""Token operators against the tokenizer library itself."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from followscope.llm import bpe, token_count, token_store

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LETTERS = "aabté̸=<>|  \n\t\x00\x1c.,;'s're1234ßİΣς漢字🎉 ́"


@pytest.fixture(scope="module")
def texts() -> list:
    # Texts made up for these tests: odd characters, special tokens in both cases, very long words.
    made = random.Random(3)
    mixed = ["".join(made.choice(LETTERS) for _ in range(made.randint(0, 60))) for _ in range(300)]
    odd = [None, "", " \n", " ", "It's <|endoftext|>x<|STARTOFTEXT|>. É.̸", "a" * 5001 + "." * 300, "ab" * 3000 + " Thing, thing. THING!"]
    return odd + mixed + mixed[:5]


@pytest.fixture(scope="module")
def encoded(texts) -> list:
    return [e.ids for e in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column whose name clashes with one that the operators return.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string")


def test_counts_equal_the_library(docs, texts, encoded):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_count.count_tokens(docs, PATH).collect()}
    assert got == {i: (len((t or "").encode()), len(e)) for i, (t, e) in enumerate(zip(texts, encoded, strict=True))}


def test_ids_and_decoded_text_equal_the_library(docs, encoded):
    library = Tokenizer.from_file(PATH)
    rows = bpe.encode_and_decode(docs, PATH, with_ids=True, with_text=True).collect()
    assert len(rows) == len(encoded)
    for r in rows:
        assert r.ids == encoded[r.doc_id] and r.n_tokens == len(r.ids)
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


def test_long_batches_are_encoded_a_little_at_a_time(docs):
    class Table:
        """Hands back the function that would run over the batches of a table."""

        schema = docs.schema
        select = lambda self, *columns: self
        mapInArrow = lambda self, function, schema: function

    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(40)], "text": ["made up " * 12_500] * 40})
    sizes = [len(done) for done in bpe.encode_and_decode(Table(), PATH)(iter([batch]))]
    assert sum(sizes) == 40 and max(sizes) * 100_000 <= 1 << 20


def test_store_returns_what_was_written(spark, docs, encoded, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "CHUNK_IDS", 1000)
    token_store.write_tokens(docs.repartition(5), str(tmp_path / "store"), PATH, end_id=2)
    before = 0
    for r in token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect():
        ids = [*encoded[r.doc_id], 2]
        assert (r.start, r.n_tokens, r.ids) == (before, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        before += len(ids)


def test_planes_give_the_ids_back():
    ids = np.random.default_rng(1).integers(0, 1 << 32, token_store.BLOCK_IDS + 17, dtype=np.uint32)
    assert (token_store.from_planes(token_store.to_planes(ids)) == ids).all()
    assert len(token_store.from_planes([])) == 0


def test_empty_table(spark, docs, tmp_path):
    none = docs.limit(0)
    assert token_count.count_tokens(none, PATH).count() == 0
    assert bpe.encode_and_decode(none, PATH).count() == 0
    token_store.write_tokens(none, str(tmp_path / "store"), PATH, end_id=2)
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0
