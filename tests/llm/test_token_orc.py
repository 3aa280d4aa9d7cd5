import os
import random

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from wattlake.llm.token_orc import PieceEncoder, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_pieces_encode_like_whole_texts(library):
    draw = random.Random(3)
    parts = ["a", "B", " ", "  ", "\n", "\t", "\x1c", "'s", "1", "é", "<|endoftext|>", ".", "x y"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(3000)]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert PieceEncoder(PATH).encode_batch(pa.array(texts)).to_pylist() == want
    small = PieceEncoder(PATH, cached_pieces=9)
    assert [small.encode_batch(pa.array([t]))[0].as_py() for t in texts[:300]] == want[:300]


def test_round_trip(spark, odd_docs, prose, library, tmp_out):
    for name, docs in (("odd", odd_docs), ("prose", prose)):
        write_token_files(docs, f"{tmp_out}/{name}", PATH)
        found = sorted(read_token_files(spark, f"{tmp_out}/{name}").collect(), key=lambda r: r.start)
        ids = [-1 if r.doc_id is None else r.doc_id for r in found]
        assert ids == sorted(ids)
        ends = [r.start + r.n_tokens for r in found]
        assert [r.start for r in found] == [0, *ends[:-1]] and all(len(r.ids) == r.n_tokens for r in found)
        want = sorted((str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.select("doc_id", "text").collect())
        assert sorted((str(r.doc_id), list(r.ids)) for r in found) == want


def test_single_documents_are_found_by_id(spark, prose, tmp_out):
    write_token_files(prose, f"{tmp_out}/files", PATH)
    found = read_token_files(spark, f"{tmp_out}/files").where("doc_id = 17")
    assert found.count() == 1
    assert "EqualTo(doc_id,17)" in found._jdf.queryExecution().toString()
    part = next(f for f in sorted(os.listdir(f"{tmp_out}/files")) if f.endswith(".orc"))
    assert orc.ORCFile(f"{tmp_out}/files/{part}").nstripes >= 1


def test_empty_table(spark, no_docs, tmp_out):
    write_token_files(no_docs, f"{tmp_out}/none", PATH)
    assert read_token_files(spark, f"{tmp_out}/none").count() == 0


def test_frequent_words_are_encoded_once(library):
    encoder, sent = PieceEncoder(PATH, cached_pieces=12), []
    encode = encoder._encoded
    encoder._encoded = lambda texts: sent.extend(texts) or encode(texts)
    encoder.encode_batch(pa.array(["the river"]))
    texts = ["the river, river. (river) river!", "the river one two three four five six seven", "the river; eight nine ten eleven", "a river"]
    for text in texts:
        sent.clear()
        assert encoder.encode_batch(pa.array([text]))[0].as_py() == library.encode(text, add_special_tokens=False).ids
        assert not any(" river" in t and "(" not in t for t in sent)
    assert b"one" not in encoder.known
