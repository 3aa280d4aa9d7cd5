"""Find secrets in texts: known forms by pattern, others because they look random.

Known forms are assignments to names such as `password`, access key ids and long hex
strings.  Beyond them, every run of encoding characters is put through three tests of
randomness in its inferred alphabet: chi-squared uniformity of its characters, the number
of runs above and below the middle of the alphabet, and the correlation of neighbours.
Alphabets are ordered by how common their characters are in prose, so that words and names
fail them.  Strings without a digit have alphabets of their own.  Runs of fewer than 16
characters, or 20 without a digit, are left out: the tests cannot tell them from long words.

How small a p-value still counts as random is decided per alphabet and length band:
random strings have p-values spread evenly, so the upper part of the band's p-values
tells how many random strings to expect, and the limit is set where all but a small
share of the distinct strings above it are accounted for.  Short strings, which the tests tell
apart less well, thus face a higher limit.  Everything is built-in expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.session import checkpoint_root

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# In the order in which kinds are listed where spans start together.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+|[A-Za-z+/_=-]{20,}+)"
_LETTERS = "etaoinshrdlucmfwypvbgkjqxz"
# Characters of each alphabet, the most common in prose first.
ALPHABETS = {
    "hex": "eadcbf0123456789",
    "alnum": f"{_LETTERS}0123456789",
    "base64": f"{_LETTERS}{_LETTERS.upper()}0123456789+/-_",
    # Those of strings without a digit.
    "letters": _LETTERS,
    "cased": f"{_LETTERS}{_LETTERS.upper()}",
    "symbols": f"{_LETTERS}{_LETTERS.upper()}+/-_",
}
BINS = 20
LENGTHS = (19, 24, 32, 48, 64, 128)  # upper ends of the length bands
BLOCK = 1000  # matches whose positions are added up together
SPANS = "array<struct<start: bigint, kind: int, end: bigint, hit: string>>"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches as structs (start, kind, end, hit), in code points; the end is exclusive.

    Positions are added up within blocks of matches, and then from block to block: a list that
    grows match by match is copied each time, which takes too long for very many matches.
    """
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    # The text after the last match is a gap without a hit.
    pairs = F.filter(F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))), lambda p: p["hit"].isNotNull())

    def span(start: Column, hit: Column) -> Column:
        end = (start + F.length(hit)).cast("bigint")
        return F.struct(start.cast("bigint").alias("start"), F.lit(kind).alias("kind"), end.alias("end"), hit.alias("hit"))

    def add(state: Column, pair: Column) -> Column:
        found = span(state["at"] + F.length(pair["gap"]), pair["hit"])
        return F.struct(found["end"].alias("at"), F.concat(state["spans"], F.array(found)).alias("spans"))

    nothing = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("spans"))

    def in_blocks(pairs: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / BLOCK).cast("int"))
        return F.transform(numbers, lambda b: F.aggregate(F.slice(pairs, b * BLOCK + 1, F.lit(BLOCK)), start, add))

    def put_together(blocks: Column) -> Column:
        begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("starts"))
        starts = F.aggregate(
            blocks, begin, lambda s, b: F.struct((s["at"] + b["at"]).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")))["starts"]
        return F.flatten(F.zip_with(blocks, starts, lambda b, at: F.transform(b["spans"], lambda s: span(s["start"] + at, s["hit"]))))

    # An array of one element holds a value for use in several places.
    blocks = F.transform(F.array(pairs), in_blocks)
    return F.when(text.rlike(pattern), F.transform(blocks, put_together)[0]).otherwise(nothing)


def _normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (logistic approximation)."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _total(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def _with_battery(candidates: DataFrame) -> DataFrame:
    """Add `alphabet` and `p`, the combined p-value, to rows with the string `hit`."""
    hit = F.col("hit")
    one_case = hit.rlike("^([a-z0-9]+|[A-Z0-9]+)$")
    without_digit = F.when(one_case, "letters").when(hit.rlike("^[A-Za-z]+$"), "cased").otherwise("symbols")
    with_digit = F.when(hit.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(one_case, "alnum").otherwise("base64")
    rows = candidates.withColumn("alphabet", F.when(hit.rlike("[0-9]"), with_digit).otherwise(without_digit))
    letters = F.when(F.col("alphabet").isin("base64", "cased", "symbols"), hit).otherwise(F.lower(hit))
    order = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])[F.col("alphabet")]
    rows = rows.select("*", letters.alias("letters"), order.alias("order"), F.length(hit).cast("double").alias("n"))
    rows = rows.withColumn(  # each character's place in its alphabet, from 0 to 1
        "x", F.expr("transform(split(letters, ''), c -> (greatest(instr(`order`, c), 1) - 0.5D) / length(`order`))")
    )
    bins = F.least(F.lit(8.0), F.floor(F.col("n") / 5))
    rows = rows.withColumn("bins", bins).withColumn(
        "chi2", F.expr("aggregate(transform(sequence(0, CAST(bins AS int) - 1), b -> CAST(size(filter(x, v -> floor(v * bins) = b)) AS double)), 0D, (s, c) -> s + c * c) * bins / n - n")
    )
    free = F.col("bins") - 1
    uniform = _normal_tail((F.pow(F.greatest(F.col("chi2"), F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    n, x = F.col("n"), F.col("x")
    above = F.expr("CAST(size(filter(x, v -> v > 0.5D)) AS double)")
    changes = F.expr("CAST(size(filter(sequence(2, CAST(n AS int)), i -> (x[i - 1] > 0.5D) <> (x[i - 2] > 0.5D))) AS double)")
    expected = 2 * above * (n - above) / n
    spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
    runs = F.when((above == 0) | (above == n), 0.0).otherwise(2 * _normal_tail(F.abs(changes - expected) / spread))
    mean = _total(x) / n
    rows = rows.withColumn("mean", mean)
    around = F.greatest(_total(x, lambda v: (v - F.col("mean")) * (v - F.col("mean"))), F.lit(1e-9))
    together = F.expr("aggregate(sequence(2, CAST(n AS int)), 0D, (s, i) -> s + (x[i - 1] - mean) * (x[i - 2] - mean))")
    serial = 2 * _normal_tail(F.abs(together / around * F.sqrt(n)))
    return rows.withColumn("p", F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial)))


def _band(length: Column) -> Column:
    band = F.lit(len(LENGTHS))
    for i, most in reversed(list(enumerate(LENGTHS))):
        band = F.when(length <= most, i).otherwise(band)
    return band


def random_limits(counts: list[tuple[str, int, int, int]], share: float) -> dict[tuple[str, int], float]:
    """Smallest p-value that counts as random, by alphabet and band, from counts per p-value bin.

    The strings in the upper half of the bins are taken as random and evenly spread.  The limit is
    the lowest at which the strings above it exceed those expected by at most `share` of them,
    give or take the chance in small counts.
    """
    bands: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0] * BINS)
    for alphabet, band, at, n in counts:
        bands[alphabet, band][min(at, BINS - 1)] += n
    limits = {}
    for key, n in bands.items():
        per_bin, limit = sum(n[BINS // 2 :]) / (BINS - BINS // 2), BINS // 2
        while limit > 0 and sum(n[limit - 1 :]) * (1 - share) <= per_bin * (BINS - limit + 1) + math.sqrt(per_bin) + 1:
            limit -= 1
        limits[key] = max(limit, 0.2) / BINS
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.05) -> DataFrame:
    """One row per row of `docs`: `row_id`, `known` and `spans`.

    Both are arrays of (start, kind, end, hit), positions in code points, ordered by start and
    kind; a kind is its place in KINDS.  `known` has the spans of known forms, `spans` also the
    random strings outside them; about `share` of the distinct ones may be ordinary text.  Null and empty
    texts have none.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= 8)
    known = F.concat(assigned, *[_matches(text, PATTERNS[name], i) for i, name in enumerate(PATTERNS) if i])
    found = docs.select(
        F.col(f"`{id_col}`").alias("row_id"), F.monotonically_increasing_id().alias("row"),
        F.array_sort(known).alias("known"), _matches(text, CANDIDATE, KINDS.index(RANDOM)).alias("candidates"),
    ).checkpoint()
    candidates = found.select("row", "known", F.explode("candidates").alias("c")).where(
        ~F.exists("known", lambda k: (k["start"] < F.col("c.end")) & (k["end"] > F.col("c.start")))
    )
    tested = _with_battery(candidates.select("row", "c", F.col("c.hit").alias("hit"))).select(
        "row", "c", "alphabet", _band(F.col("n")).alias("band"), "p"
    ).checkpoint()
    bins = F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).cast("int")
    # Each string counts once, however often it is copied: copies say nothing about how p-values are spread.
    distinct = tested.select("alphabet", "band", bins.alias("bin"), "c.hit").distinct()
    counts = distinct.groupBy("alphabet", "band", "bin").count().collect()  # at most one row per alphabet, band and bin
    limit = F.lit(1.0)
    for (alphabet, band), least in random_limits([tuple(r) for r in counts], share).items():
        limit = F.when((F.col("alphabet") == alphabet) & (F.col("band") == band), least).otherwise(limit)
    random = tested.where(F.col("p") >= limit).groupBy("row").agg(F.collect_list("c").alias("more"))
    spans = F.array_sort(F.concat("known", F.coalesce("more", F.array().cast(SPANS))))
    return found.join(random, "row", "left").select("row_id", "known", spans.alias("spans"))
