import re

import pytest

from wattlake.llm.mixing import mix_sources, mixing_plan, source_targets, word_count


def test_word_count(odd_docs):
    for r in odd_docs.select("text", word_count(odd_docs.text).alias("n")).collect():
        assert r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))


def plain_targets(sources, most):
    """Share the total by weight; cap, and share the excess again, until no source is above."""
    total, capped = sum(s for s, _ in sources.values()), set()
    while True:
        left = total - sum(most * sources[k][0] for k in capped)
        weight = sum(w for k, (_, w) in sources.items() if k not in capped)
        target = {k: most * s if k in capped else left * w / weight for k, (s, w) in sources.items()}
        over = {k for k, (s, _) in sources.items() if target[k] > most * s}
        if not over:
            return target
        capped |= over


def test_targets_share_the_total_and_respect_the_limit(spark):
    sources = {"a": (1000, 1.0), "b": (10, 2.0), "c": (100, 3.0), "d": (400, 1.0), "e": (0, 2.0)}
    df = spark.createDataFrame([(k, s, w) for k, (s, w) in sources.items()], "source string, source_size long, weight double")
    found = {r.source: r for r in source_targets(df).collect()}
    want = plain_targets({k: v for k, v in sources.items()}, 3)
    assert {k: r.target for k, r in found.items()} == pytest.approx(want)
    assert sum(r.target for r in found.values()) == pytest.approx(1510)
    assert found["e"].rate == 0 and all(r.rate <= 3 for r in found.values())


def test_taken_words_come_near_targets_and_repeat(prose):
    def taken():
        return sorted((r.doc.doc_id, r.copies, r.size, r.doc.source, r.target, r.rate) for r in mixing_plan(prose).collect())

    first = taken()
    assert first == taken()
    assert all(int(rate) <= copies <= int(rate) + 1 and copies <= 3 for _, copies, _, _, _, rate in first)
    total = sum(size for _, _, size, _, _, _ in first)
    assert sum(copies * size for _, copies, size, _, _, _ in first) == pytest.approx(total, rel=0.1)


def test_odd_rows(odd_docs, no_docs):
    planned = mixing_plan(odd_docs).collect()
    assert len(planned) == odd_docs.count()
    assert {r.source_size for r in planned if r.doc.source is None} == {20}
    mixed = mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(r.copies for r in planned)
    assert mixing_plan(no_docs).count() == 0 and mix_sources(no_docs).count() == 0
