import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattlake.llm.token_alignment import _token_pairs, align_tokens, byte_ranges, join_fragments, link_statistics


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: white space of all kinds, special tokens as plain text, rare characters, no spaces, and very long."""
    draw = random.Random(8)
    marks = [" ", "  ", "\n", "\t ", " \n", "a", "Zebra", "don't", "1234", "é", "ção", "你好", "🎉", "<s>", "<|endoftext|>", "</s> ", "▁", " ", "ﬁ", "?!", "\x1c "]
    return [None, "", " ", "  ", "x", " x", "x ", "\n", *["".join(draw.choices(marks, k=draw.randrange(1, 30))) for _ in range(300)],
            "word and another one, " * 400, "ab" * 3000, "same text"] + ["same text"] * 2


def brute_force(texts, paths):
    """Groups and links of each text, token by token, from the libraries' own encoding of whole texts."""
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    names = _token_pairs(*paths)
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelt = [b"".join(names.a_bytes[i] for i in a), b"".join(names.b_bytes[i] for i in b)]
        if not text or spelt != [(" " + text).encode()] * 2:
            found.append(([], []))
            continue
        groups, links, i, j, left, right = [([], [])], [], 0, 0, 0, 0
        while i < len(a):
            left, right = left or len(names.a_bytes[a[i]]), right or len(names.b_bytes[b[j]])
            links.append((a[i], b[j]))
            both = min(left, right)
            left, right = left - both, right - both
            if not left:
                groups[-1][0].append(a[i])
                i += 1
            if not right:
                groups[-1][1].append(b[j])
                j += 1
            if not left and not right:
                groups.append(([], []))
        found.append((groups[:-1], links))
    return found


def groups_of(row):
    a, b = iter(row.a), iter(row.b)
    return [([next(a) for _ in range(m)], [next(b) for _ in range(n)]) for m, n in zip(row.a_sizes, row.b_sizes)]


@pytest.mark.parametrize("range_size,most_pairs", [(1 << 16, 4_000_000), (9, 300)])
def test_equals_brute_force(spark, odd_texts, paths, range_size, most_pairs):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").repartition(3)
    aligned = align_tokens(docs, *paths, range_size=range_size).checkpoint()
    counted = {r.row_id: r for r in link_statistics(aligned, *paths, most_pairs=most_pairs).collect()}
    rows = aligned.orderBy("row_id").collect()
    expected = brute_force(odd_texts, paths)
    counts = Counter(x for _, links in expected for x in links)
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(top.get(b, 0), n)
    assert len(rows) == len(expected) and sum(bool(g) for g, _ in expected) > 100
    for row, (groups, links), text in zip(rows, expected, odd_texts):
        assert groups_of(row) == groups, text
        n = counted[row.row_id]
        assert (n.n_links, n.n_best, n.count_sum) == (len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links))


def test_odd_rows(odd_docs, no_docs, paths):
    found = align_tokens(odd_docs, *paths, range_size=1000)
    assert sorted(str(r.row_id) for r in found.collect()) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert link_statistics(align_tokens(no_docs, *paths), *paths).count() == 0


def test_ranges_lose_only_the_spaces_between_them():
    text = "one two  three\n four" * 50
    assert " ".join(byte_ranges(text, 7)) == text and len(byte_ranges(text, 7)) > 50
    assert byte_ranges("x" * 100, 7) == ["x" * 100]


def test_fragments_cut_anywhere_join_in_any_order(spark):
    """Made-up token ends; a token belongs to the range in which it ends."""
    draw = random.Random(2)
    a, b = ([*sorted(draw.sample(range(1, 300), 90)), 300] for _ in range(2))

    def fragment(low, high):
        mine = [[x for x in side if low < x <= high] for side in (a, b)]
        ends = [low, *sorted(set(mine[0]) & set(mine[1])), high]
        sizes = [[sum(s < x <= e for x in side) for s, e in zip(ends, ends[1:])] for side in mine]
        return (*mine, *sizes)

    cuts = [0, *sorted(draw.sample(range(1, 300), 11)), 300]
    parts = [fragment(*c) for c in zip(cuts, cuts[1:])]
    schema = "array<struct<a:array<int>,b:array<int>,a_sizes:array<int>,b_sizes:array<int>>>"

    def joined(some):
        return tuple(spark.createDataFrame([(some,)], f"f {schema}").select(join_fragments(F.col("f")).alias("f")).first().f)

    whole = fragment(0, 300)
    assert joined(parts) == whole
    assert joined([joined(parts[:5]), joined([joined(parts[5:7]), joined(parts[7:])])]) == whole
