import random

import pytest
import xxhash

from wattlake.llm.components import connected_components
from wattlake.llm.simhash import covering_masks, drop_near_duplicates, near_duplicates, near_links, simhash


def plain_simhash(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_definition(odd_docs):
    for d in odd_docs.collect():
        if d.doc_id != 6:
            assert simhash(d.text, 3) == plain_simhash(d.text, 3)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(str(i) for i in range(1000))
    monkeypatch.setattr("wattlake.llm.simhash.CHUNK", 70)
    assert simhash(text, 3) == plain_simhash(text, 3)


def test_every_pair_of_bits_is_left_out_by_some_table():
    masks = covering_masks()
    assert all(any(not (m >> i & 1 or m >> j & 1) for m in masks) for i in range(64) for j in range(64))


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_components_equal_all_pairs(spark, distance):
    draw = random.Random(distance)
    values = {draw.getrandbits(64) - (1 << 63) for _ in range(40)}
    for _ in range(400):  # families whose members lie a few bits apart
        value = draw.choice(sorted(values))
        for _ in range(draw.randrange(1, 4)):
            bit = draw.randrange(64)
            value ^= 1 << bit if bit < 63 else -(1 << 63)
        values.add(value)
    values = sorted(values)
    root = {v: v for v in values}
    for _ in values:
        new = {v: min(root[w] for w in values if ((v ^ w) & (1 << 64) - 1).bit_count() <= distance) for v in values}
        if new == root:
            break
        root = new
    links = near_links(spark.createDataFrame([(v,) for v in values], "fp long"), distance)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == root


def test_rows_and_odd_cases(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    blank = [r for r in found if r.fp == 0]
    assert {r.row_id for r in blank} == {4, 5, 7, None} and {r.component_id for r in blank} == {4}
    assert sum(r.kept for r in found) == len({(r.component_id, r.fp if r.component_id is None else 0) for r in found})
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.kept for r in found)
    assert near_duplicates(no_docs).count() == 0 and drop_near_duplicates(no_docs).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(odd_docs, distance=3)
