import random
from collections import Counter

import numpy as np
import pytest

from wattlake.llm.spelling import one_edit_apart, spelling_variants, text_words

LETTERS = "abé"


def edits(word, letters):
    """All words one letter away."""
    found = {word[:i] + word[i + 1 :] for i in range(len(word))}
    found |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    found |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return found - {word}


def brute_force(words, least_length=7, least_count=2, ratio=10):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= least_length and c >= least_count}
    letters = {c for w in n for c in w}
    near = {w: [x for x in edits(w, letters) if x in n] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, root(w), form.get(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def result(df, **options):
    found = spelling_variants(df, **options)
    assert found.columns == ["word", "root", "form", "n", "n_near", "form_n"]
    return sorted(tuple(r) for r in found.collect())


def test_equals_brute_force_on_dense_words(spark):
    """Made-up words of few letters, so that most have many near words and long runs of one letter."""
    draw = random.Random(3)
    some = ["".join(draw.choices(LETTERS, weights=(6, 2, 1), k=draw.randrange(3, 12))) for _ in range(1500)]
    words = [w for w in some for _ in range(int(10 ** draw.uniform(0, 2.5)))] + [None] * 5
    words += ["zzzzzzz"] * 400 + ["zzzzzzy"] * 30 + ["zzzzzyy"] * 2  # a form of a form
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    found = result(df)
    assert found == brute_force(words)
    assert any(r[2] for r in found) and any(r[2] != r[1] for r in found if r[2])
    assert result(df, least_length=4, least_count=1, ratio=2) == brute_force(words, 4, 1, 2)


def test_real_words(prose):
    words = text_words(prose, 7)
    assert result(words) == brute_force([r.word for r in words.collect()])


def test_long_words_and_no_words(spark):
    long = "ab" * 20_000
    words = [long] * 30 + [long[:-1]] * 3 + [long + "c"] * 2
    assert result(spark.createDataFrame([(w,) for w in words], "word string")) == brute_force_long(words)
    assert result(spark.createDataFrame([], "word string")) == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), least_length=3)


def brute_force_long(words):
    a, b, c = dict.fromkeys(words)
    return sorted([(a, a, None, 30, 2, None), (b, a, a, 3, 1, 30), (c, a, a, 2, 1, 30)])


def test_one_edit_apart_finds_replaced_and_added_letters():
    words = ["abc", "abd", "abcd", "xabc", "abcde", "acb", "ab"]
    codes = np.array(words, "U5").view(np.uint32).reshape(len(words), 5)
    query, word = one_edit_apart(codes[:1, :3], codes[:4, :4])
    assert [words[i] for i in word] == ["abd", "abcd", "xabc"] and set(query) == {0}


def test_text_words(odd_docs):
    found = {(r.row_id, r.word) for r in text_words(odd_docs, 5).collect()}
    assert (3, "tapis") in found and (9, "ünïcode") not in found and (9, "Ünïcode") not in {(i, w) for i, w in found if w[0] == "u"}
    assert all(len(w) >= 5 for _, w in found)
