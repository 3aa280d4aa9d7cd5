"""Find licence texts and notices by the digest of their canonical form.

Known texts and all passages of the documents are normalised alike: lower case, no
punctuation, no copyright lines, one spelling of words that licences spell in two ways.
The digests of whole passages are then hash-joined to those of the known texts.  A
licence of several paragraphs is found where a document has every one of them, so a
licence file and a source file that quotes the licence are both recognised, however
their lines are wrapped, also in comments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.license_texts import LICENSES

# Spellings that mean the same in licences: the second is used.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization", "favour": "favor",
    "acknowledgement": "acknowledgment", "judgement": "judgment", "merchantibility": "merchantability", "non commercial": "noncommercial",
    "per cent": "percent", "https": "http", "v2 0": "version 2 0", "v3": "version 3", "copyright holder": "copyright owner",
}
# Within a passage only lines with a year or sign count, as licences' own lines may start with the word.
_YEAR = r"(?:[0-9]{4}|yyyy|year)"
_COPYRIGHT_LINE = (
    r"(?m)(?:\A[^\p{L}\p{N}\n]*+copyright|^[^\p{L}\p{N}\n(©]*+(?:copyright[^\p{L}\p{N}\n©]*+(?:©|c\)|" + _YEAR + r")|(?:\(c\)|©)[^\n]*?" + _YEAR + r"))[^\n]*+$"
)
_PARAGRAPH = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"  # lines without a letter or digit, such as ` *` in a comment
# Where a paragraph may hold more than the licence's own: at numbered items, and where comments meet code.
_ITEM = r"\n(?=[^\p{L}\p{N}\n]*+[0-9]{1,2}[.)][ \t])"
_MARK = r"[ \t]*+(?:#|//|--|;|%)"
_COMMENT_EDGES = [rf"(?m)^({_MARK}[^\n]*+)\n(?!{_MARK})", rf"(?m)^((?!{_MARK})[^\n]++)\n(?={_MARK})", r"(\*/)", r"()(?=/\*)"]


def canonical(text: Column) -> Column:
    """Canonical form of a passage; empty if nothing but a copyright line is left."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def _passages(text: Column) -> Column:
    """The text's lines, and its paragraphs of more than one line, whole and cut at items and comment edges."""
    apart = text
    for edge in _COMMENT_EDGES:
        apart = F.regexp_replace(apart, edge, "$1\n\n")
    paragraphs = F.concat(F.split(text, _PARAGRAPH), F.split(apart, f"{_PARAGRAPH}|{_ITEM}"))
    return F.concat(F.split(text, "\n"), F.filter(paragraphs, lambda p: F.contains(F.trim(p), F.lit("\n"))))


def known_licenses(spark: SparkSession, texts: dict[str, list[str]] = LICENSES) -> DataFrame:
    """One row per paragraph of each known text: `license`, `version`, `parts`, `digest`."""
    rows = [(name, i, text) for name, versions in texts.items() for i, text in enumerate(versions)]
    parts = F.filter(F.transform(F.split("text", _PARAGRAPH), canonical), lambda p: p != "")
    digests = F.array_distinct(F.transform(parts, lambda p: F.md5(p.cast("binary"))))
    known = spark.createDataFrame(rows, "license string, version int, text string").select("license", "version", digests.alias("digests"))
    return known.select("license", "version", F.size("digests").alias("parts"), F.explode("digests").alias("digest"))


def find_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: `row_id` and `licenses`, the sorted names of the known texts it holds whole.

    Null, empty and blank texts have none.  A text that is repeated in a document counts once.
    An empty table gives an empty result.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    rows = docs.select(
        F.col(f"`{id_col}`").alias("row_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")
    )
    passages = rows.select("row_id", "row", F.explode(F.array_distinct(_passages(F.col("text")))).alias("passage"))
    digests = passages.select("row_id", "row", F.md5(canonical(F.col("passage")).cast("binary")).alias("digest"))
    # All passages of a row are in one task, so they are reduced to one row before the shuffle.
    part = F.when(F.col("license").isNotNull(), F.struct("license", "version", "parts", "digest"))
    found = digests.join(F.broadcast(known), "digest", "left").groupBy("row", "row_id").agg(F.collect_set(part).alias("found"))

    def whole(p: Column) -> Column:
        same = F.filter("found", lambda q: (q["license"] == p["license"]) & (q["version"] == p["version"]))
        return F.size(same) == p["parts"]

    licenses = F.array_sort(F.array_distinct(F.transform(F.filter("found", whole), lambda p: p["license"])))
    return found.select("row_id", licenses.alias("licenses"))
