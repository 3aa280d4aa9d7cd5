"""All credentials here are made up for the tests."""

import random
import re
import string

from wattlake.llm.secret_scan import KINDS, _with_battery, find_secrets, random_limits

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_known_forms_equal_plain_patterns(spark, prose):
    draw = random.Random(2)
    parts = ["token", "=", ":", " ", "'", '"', "api_key", "PassWord", "abcdefgh", "12345678", "AKIA", "ABCDEFGH1234", "é", "🎉", "0123456789abcdef", ".", "\n"]
    made = spark.createDataFrame([(i, "".join(draw.choice(parts) for _ in range(40))) for i in range(2000)], "doc_id long, text string")
    for docs in (made, prose.select("doc_id", "text")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in find_secrets(docs).collect():
            assert [(s.start, s.kind, s.end) for s in r.known] == known(texts[r.row_id])
            assert {tuple(s) for s in r.known} <= {tuple(s) for s in r.spans}
            assert all(texts[r.row_id][s.start : s.end] == s.hit for s in r.spans)


def test_random_strings_are_told_from_names(spark):
    draw = random.Random(0)

    def text():
        key = "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(40))
        return f"{key} some_function_name_with_index_{draw.randrange(99)} IMG-20240101-12345678{draw.randrange(9999)} section-12-of-the-annual-report"

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    hits = [s for r in find_secrets(docs).collect() for s in r.spans if KINDS[s.kind] == "random"]
    assert sum(s.start == 0 for s in hits) > 370 and sum(s.start > 0 for s in hits) < 20


def test_limits_follow_the_bands():
    even = [("hex", 0, i, 50) for i in range(20)]
    assert random_limits(even, 0.05)["hex", 0] < 0.05
    assert random_limits([*even, ("hex", 0, 0, 5000), ("hex", 0, 1, 400)], 0.05)["hex", 0] >= 0.1


def test_keys_without_digits_and_short_keys(spark):
    draw = random.Random(4)
    kinds = [(string.ascii_letters, 40), (string.ascii_lowercase, 24), (string.ascii_letters + string.digits, 18)]
    keys = [["".join(draw.choice(letters) for _ in range(n)) for letters, n in kinds] for _ in range(300)]
    words = "some_function_name_without_index internationalisation /usr/share/common-licenses -------------------- ===================="
    docs = spark.createDataFrame([(i, " ".join([*k, words])) for i, k in enumerate(keys)], "doc_id long, text string")
    hits = {s.hit for r in find_secrets(docs).collect() for s in r.spans if KINDS[s.kind] == "random"}
    for same_kind in zip(*keys):
        # A short key seldom has no digit, and is then not told from a word.
        assert len(hits.intersection(same_kind)) > 0.85 * len(same_kind)
    assert not hits.intersection(words.split())


def test_copies_do_not_move_the_limits(spark):
    draw = random.Random(1)
    keys = ["".join(draw.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(300)]

    def hits(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return {s.hit for r in find_secrets(docs).collect() for s in r.spans if KINDS[s.kind] == "random"}

    p = {r.hit: r.p for r in _with_battery(spark.createDataFrame([(k,) for k in keys], "hit string")).select("hit", "p").collect()}
    copied = next(k for k in keys if 0.3 <= p[k] < 0.35)
    once = hits(keys)
    assert copied in once and len(once) > 280
    assert hits(keys + [copied] * 3000) == once


def test_odd_rows(odd_docs, no_docs):
    found = find_secrets(odd_docs).collect()
    assert len(found) == odd_docs.count() and not any(r.spans for r in found)
    assert find_secrets(no_docs).count() == 0
