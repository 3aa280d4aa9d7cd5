import random
from collections import Counter

import pytest

from wattlake.llm.substring_dedup import drop_repeated_passages, repeated_windows

SPACES = " \t\n\x0b\x0c\r"


def split(text):
    for c in SPACES:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def brute_force(rows, window):
    """(id, words, words removed, text kept) for every row, from a count of all windows."""
    words = [(i, split(t or "")) for i, t in rows]
    seen = Counter(tuple(w[s : s + window]) for _, w in words for s in range(len(w) - window + 1))
    found = []
    for i, w in words:
        gone = {s + k for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for k in range(window)}
        found.append((str(i), len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone)))
    return sorted(found)


def result(docs, **options):
    return sorted((str(r.row_id), r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs, **options).collect())


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up texts that share passages, hold them twice, or repeat a few words over and over."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    passages = [[draw.choice(words) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(150):
        parts = [draw.choice([*passages, ["same"] * draw.randrange(9)]) if draw.random() < 0.4 else [draw.choice(words) for _ in range(draw.randrange(8))]
                 for _ in range(draw.randrange(7))]
        rows.append((i % 140, draw.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("counters", [2, 20, 100_000])
@pytest.mark.parametrize("window", [3, 7])
def test_equals_a_count_of_all_windows(mixed, window, counters):
    rows, docs = mixed
    assert result(docs, window=window, counters=counters) == brute_force(rows, window)


def test_real_and_odd_texts(prose, odd_docs, no_docs):
    for docs, window in ((prose, 35), (odd_docs, 5)):
        found = result(docs, window=window)
        assert found == brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], window)
        assert any(r[2] for r in found) and any(not r[2] for r in found)
    assert drop_repeated_passages(no_docs).count() == 0


def test_windows_within_and_across_strings():
    found = repeated_windows([b"a b c d", b"x a b c", b"q q q q"], 3)
    assert [f.tolist() for f in found] == [[True, False], [False, True], [True, True]]


def test_window_size_is_checked(no_docs):
    with pytest.raises(ValueError):
        drop_repeated_passages(no_docs, window=2)
