import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattlake.llm.word_bpe import WordBPE, encode_and_decode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_equals_the_library(odd_docs, prose, library):
    for docs in (odd_docs, prose):
        found = encode_and_decode(docs, PATH).collect()
        texts = sorted((str(r.doc_id), r.text or "") for r in docs.select("doc_id", "text").collect())
        want = sorted((i, library.encode(t, add_special_tokens=False).ids) for i, t in texts)
        assert sorted((str(r.row_id), list(r.ids)) for r in found) == want
        assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in found)


def test_special_tokens_contractions_and_long_words(library):
    texts = ["x<|endoftext|>y <|startoftext|>", "don't 'S we'll 4.5", "ab" * 5000 + "/*" * 40, "\x85a\xa0b\x1cc", "ΌΣΟΣ. ﬁ Å ½"]
    small = WordBPE(PATH, cached_words=3)
    for text in texts:
        assert small.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_short_and_long_words_merge_alike():
    codec = WordBPE(PATH)
    words = [w.encode() for w in ("international", "aaaaaaaaaaaa", "x", "thethethethe", "0123456789abcdef")]
    for short, word in zip(codec._merge_short(words), words):
        assert np.array_equal(short, codec._merge_long(word))


def test_empty_table(no_docs):
    assert encode_and_decode(no_docs, PATH).count() == 0
