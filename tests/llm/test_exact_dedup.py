from collections import Counter, defaultdict

from wattlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, frequent_values, misra_gries


def test_misra_gries_keeps_frequent_values():
    counts: Counter = Counter()
    values = [f"rare{i}" for i in range(900)] + ["hot"] * 300
    for at in range(0, len(values), 50):
        counts = misra_gries(counts, values[at::24], 5)
    assert len(counts) <= 5
    for at in range(0, 1200, 100):
        counts = misra_gries(counts, (values * 2)[at : at + 100], 5)
    assert "hot" in counts


def test_frequent_values_are_bounded_and_complete(spark):
    df = spark.createDataFrame([(b"hot",)] * 500 + [(str(i).encode(),) for i in range(500)], "d binary")
    found = {bytes(r.value) for r in frequent_values(df, "d", 9).collect()}
    assert b"hot" in found and len(found) <= 10


def brute_force(docs):
    groups = defaultdict(list)
    for d in docs.collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in d.text or "")
        groups[text].append(d.doc_id)
    return sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids)) for ids in groups.values() for i in ids
    )


def test_matches_brute_force_with_and_without_hot_texts(odd_docs, prose):
    for docs in (odd_docs, prose):
        for counters in (2, 64):
            found = exact_duplicates(docs, counters=counters).collect()
            assert sorted((str(r.row_id), str(r.keep_id), r.group_size) for r in found) == brute_force(docs)
            assert sum(r.kept for r in found) == len({bytes(r.digest) for r in found})


def test_one_row_of_each_group_stays_with_all_columns(odd_docs, no_docs):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [(r.text or "").lower() for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(r.text or "").lower() for r in odd_docs.collect()})
    assert exact_duplicates(no_docs).count() == 0 and drop_exact_duplicates(no_docs).count() == 0
