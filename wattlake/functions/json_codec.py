"""Encoding readings as JSON messages and decoding message payloads.

Encoding is `to_json` with null fields kept.  Decoding has to tell an object that
is exactly one JSON value from text with trailing characters, accept the `NaN` and
`Infinity` number tokens, keep numbers as written and distinguish an absent key
from an explicit null.  Spark's own JSON functions do all that for plain payloads: flat
objects of numbers, nulls and strings without escapes.  A pattern recognises these, and
as it covers the whole text, nothing can follow the object.  Any other payload goes to
Python's standard JSON parser in Arrow batches.  Either way the result is text only; all
typing and checks are Spark expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from wattlake.schema import READING_FIELDS

# Lists of key names travel as comma-joined text (cheaper through Arrow than lists)
# and are split back into arrays by `decoded_lists`.
DECODED_TYPE = T.StructType(
    [T.StructField("malformed", T.BooleanType()), T.StructField("missing", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in READING_FIELDS]
    + [T.StructField("booleans", T.StringType())]
)


def encode_reading(cols: list[str] | None = None) -> Column:
    """JSON object text of the reading fields; nulls written as JSON null."""
    names = cols or READING_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})


def _storable(text: str) -> str:
    """Text without halves of surrogate pairs, which JSON can escape but UTF-8 cannot hold."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _field_text(v):
    if v is None:
        return v
    if v.__class__ is str:
        return _storable(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    return _storable(json.dumps(v, ensure_ascii=False, separators=(",", ":")))


_MALFORMED = (True, None) + (None,) * len(READING_FIELDS) + (None,)
# One decoder for all payloads: numbers and NaN/Infinity tokens stay as written.
_DECODER = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=str)


def decode_one(payload):
    """(malformed, missing keys, seven field texts, keys holding JSON booleans).

    The two key lists are comma-joined text in check order.
    """
    if payload is None:
        return _MALFORMED
    try:
        obj = _DECODER.decode(payload)
    except (ValueError, RecursionError):
        return _MALFORMED
    if obj.__class__ is not dict:
        return _MALFORMED
    values = [obj.get(k) for k in READING_FIELDS]
    missing = ",".join(k for k in READING_FIELDS if k not in obj) if len(obj) < 7 or None in values else ""
    booleans = ",".join(k for k, v in zip(READING_FIELDS, values) if v is True or v is False)
    return (False, missing, *[_field_text(v) for v in values], booleans)


def decoded_lists(text: Column) -> Column:
    """Comma-joined key names back to an array (empty text is an empty array)."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ","))


def _decode_batch(payloads: pd.Series) -> pd.DataFrame:
    """Arrow-batched payload decoder; see `decode_one`.  Null stands for a payload that needs no decoding here."""
    odd = payloads[payloads.notna()]
    rows = pd.DataFrame([decode_one(p) for p in odd], odd.index, ["malformed", "missing", *READING_FIELDS, "booleans"])
    return rows.reindex(payloads.index).astype(object).where(lambda x: x.notna(), None)


# The decoder is a pure function, but it is declared nondeterministic so that the
# optimizer never copies the call into a pushed-down filter: each payload is then
# decoded exactly once per plan.
_decode_odd = pandas_udf(_decode_batch, DECODED_TYPE).asNondeterministic()

_SPACE = r"[ \t\n\r]*+"
_TEXT = r'"(?![ \t\n\r]*+:)[^"\\\x00-\x1f]*+"'  # a colon at its start could be taken for the end of a key
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_PAIR = f"{_TEXT}{_SPACE}:{_SPACE}(?:{_TEXT}|{_NUMBER}|null){_SPACE}"
PLAIN_OBJECT = rf"\A{_SPACE}\{{{_SPACE}{_PAIR}(?:,{_SPACE}{_PAIR}){{0,40}}+\}}{_SPACE}\z"
_NUMBER_FIELD = f"({_TEXT}{_SPACE}:{_SPACE})({_NUMBER})"


def with_decoded(messages: DataFrame, keep: list[str], name: str) -> DataFrame:
    """The columns `keep`, and the decoded `payload` as a struct of DECODED_TYPE."""
    plain = F.coalesce(F.col("payload").rlike(PLAIN_OBJECT), F.lit(False))
    split = messages.select(*[F.col(c).alias(c) for c in keep], F.when(plain, F.col("payload")).alias("_plain"),
                            # A null payload is malformed, as an empty one is.
                            F.when(~plain, F.coalesce("payload", F.lit(""))).alias("_odd"))
    text = T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])
    as_written = F.regexp_replace("_plain", _NUMBER_FIELD, '$1"$2"')  # in quotes, numbers aren't written anew
    parsed = split.select(*keep, F.from_json(as_written, text).alias("_p"), F.json_object_keys("_plain").alias("_keys"), _decode_odd("_odd").alias("_d"))
    absent = F.filter(F.array(*[F.lit(f) for f in READING_FIELDS]), lambda f: ~F.array_contains(F.col("_keys"), f))
    fields = [F.col(f"_p.{f}").alias(f) for f in READING_FIELDS]
    decoded = F.struct(F.lit(False).alias("malformed"), F.array_join(absent, ",").alias("missing"), *fields, F.lit("").alias("booleans"))
    return parsed.select(*keep, F.when(F.col("_keys").isNotNull(), decoded).otherwise(F.col("_d")).alias(name))
