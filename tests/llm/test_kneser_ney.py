import math
from collections import Counter, defaultdict

import pytest

from wattlake.llm.kneser_ney import discounts, score_texts, train_ngram_model

# Made up so that words and pairs occur once, twice and more often.
TEXTS = ["a b a b c", "a b d", "", "  ", None, "c a b A B", "zz", "x y z x y", "a c", "b d d d d"]


def plain_model(texts):
    docs = [(t or "").lower().split() + ["</s>"] for t in texts]
    pairs = Counter(p for d in docs for p in zip(["<s>", *d], d))
    words, before, after = Counter(w for d in docs for w in d), Counter(w for _, w in pairs), defaultdict(dict)
    for (p, w), n in pairs.items():
        after[p][w] = n
    of_pairs, of_words = (discounts([sum(n == i for n in c.values()) for i in (1, 2, 3, 4)]) for c in (pairs, before))

    def alone(w):
        spare = sum(of_words[min(n, 3)] for n in before.values())
        return (max(before[w] - of_words[min(before[w], 3)], 0) + spare / (len(before) + 1)) / len(pairs)

    def chance(p, w):
        seen = after.get(p)
        if not seen:
            return alone(w)
        n = seen.get(w, 0)
        return (max(n - of_pairs[min(n, 3)], 0) + sum(of_pairs[min(c, 3)] for c in seen.values()) * alone(w)) / sum(seen.values())

    return words, chance


def test_scores_equal_a_plain_model(spark, tmp_out):
    model = train_ngram_model(spark.createDataFrame([(t,) for t in TEXTS], "text string"), folder=f"{tmp_out}/model")
    words, chance = plain_model(TEXTS)
    assert sum(chance("a", w) for w in [*words, "unseen"]) == pytest.approx(1)
    texts = ["a b q", None, "zz a c x", "a b a b c", "q q"]
    for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect():
        tokens = (texts[r.row_id] or "").split() + ["</s>"]
        total = sum(words.values())
        assert (r.n_tokens, r.n_known, model.tokens) == (len(tokens), sum(w in words for w in tokens), total)
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip(["<s>", *tokens], tokens)), rel=1e-5)
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in tokens))


def test_predicts_held_out_texts_better_than_word_counts(prose):
    scored = score_texts(prose.where("doc_id % 10 = 0"), train_ngram_model(prose.where("doc_id % 10 <> 0")))
    assert scored.selectExpr("sum(score) > 0.9 * sum(base_score) AS better").first().better


def test_odd_rows(odd_docs, no_docs):
    found = score_texts(odd_docs, train_ngram_model(odd_docs)).collect()
    assert len(found) == odd_docs.count() and all(r.score < 0 and r.n_known == r.n_tokens for r in found)
    assert all(math.isfinite(r.score) for r in score_texts(odd_docs, train_ngram_model(no_docs)).collect())
    assert score_texts(no_docs, train_ngram_model(odd_docs)).count() == 0


def test_needs_a_mounted_folder(no_docs):
    with pytest.raises(ValueError):
        train_ngram_model(no_docs, folder="hdfs://cluster/model")
