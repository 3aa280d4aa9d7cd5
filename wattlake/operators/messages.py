"""Ingest of reading messages: decode, validate, deduplicate and place.

Each message carries one JSON reading.  It gets exactly one status, by the first
check that applies:

1. `malformed`     the payload is not exactly one JSON object;
2. `missing_field` a required key is absent (exact case); the reason names the
                   first one in the order id, timestamp, value, property, plug_id,
                   household_id, house_id.  A key present with null is present;
3. `invalid`       the storage columns cannot hold the values: null id, a field
                   that is not a number, an unsigned column outside 0..4294967295
                   after truncation, property outside -128..127, value NaN or
                   infinite.  Numeric strings are read, JSON booleans are 1 and 0;
4. `duplicate`     an earlier valid message, in arrival order (sent_at,
                   topic_partition, topic_offset), carries the same id;
5. `stored`        otherwise.

Deduplication is a partial aggregation (the smallest arrival key per id), and the
winners are matched back by their unique topic position, so neither step puts all
copies of one id into one task through a window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.hashing import md5_shard
from wattlake.functions.json_codec import decoded_lists, with_decoded
from wattlake.operators.runs import percentiles
from wattlake.functions.numbers import is_decimal_text, is_finite, is_non_finite_text, text_double, truncated_long
from wattlake.session import checkpoint_root, saved, spread
from wattlake.schema import (
    ARRIVAL_ORDER,
    INTEGER_FIELDS,
    MESSAGE_KEY,
    NUM_SHARDS,
    PROPERTY_MAX,
    PROPERTY_MIN,
    READING_FIELDS,
    UNSIGNED_MAX,
)

ALREADY_STORED = "id already stored"
STATUSES = ["stored", "missing_field", "invalid", "duplicate", "malformed"]


def decode_messages(messages: DataFrame, keep: list[str] | None = None, booleans: bool = False) -> DataFrame:
    """Message position, `malformed`, `missing` keys and the seven fields as text.

    With `booleans`, also the list of fields whose JSON value is true or false.
    """
    keep = keep if keep is not None else MESSAGE_KEY
    d = F.col("_d")
    extra = [decoded_lists(d["booleans"]).alias("booleans")] if booleans else []
    return with_decoded(spread(messages), keep, "_d").select(
        *keep,
        d["malformed"].alias("malformed"),
        decoded_lists(d["missing"]).alias("missing"),
        *[d[f].alias(f) for f in READING_FIELDS],
        *extra,
    )


def missing_field(missing: Column) -> Column:
    """The first absent required key (they are listed in check order)."""
    return F.when(F.size(missing) > 0, missing[0])


def validate_required(decoded: DataFrame) -> DataFrame:
    """(position, missing_field, reason) for well-formed messages."""
    first = missing_field(F.col("missing"))
    return decoded.where(~F.col("malformed")).select(
        *MESSAGE_KEY,
        first.alias("missing_field"),
        F.when(first.isNotNull(), F.concat(F.lit("Missing field: "), first)).alias("reason"),
    )


def _as_number_text(field: str) -> Column:
    """The field as number text: JSON booleans become 1 and 0, strings are trimmed."""
    t = F.trim(F.col(field))
    is_bool = F.coalesce(F.array_contains(F.col("booleans"), F.lit(field)), F.lit(False))
    return F.when(is_bool & (t == "true"), F.lit("1")).when(is_bool & (t == "false"), F.lit("0")).otherwise(t)


def _with_numbers(decoded: DataFrame) -> DataFrame:
    """Add, once per field, the number text (`_t_*`), whether it is numeric
    (`_ok_*`) and its value: truncated integers (`_n_*`) or the double `_v_value`."""
    texts = decoded.select("*", *[_as_number_text(f).alias(f"_t_{f}") for f in READING_FIELDS])
    cols = []
    for f in READING_FIELDS:
        t = F.col(f"_t_{f}")
        if f == "value":
            cols.append((is_decimal_text(t) | is_non_finite_text(t)).alias("_ok_value"))
            cols.append(text_double(t).alias("_v_value"))
        else:
            cols.append(is_decimal_text(t).alias(f"_ok_{f}"))
            cols.append(truncated_long(t).alias(f"_n_{f}"))
    return texts.select("*", *cols)


def _typed() -> list[Column]:
    out = []
    for f in READING_FIELDS:
        if f == "value":
            out.append(F.when(F.col("_ok_value"), F.col("_v_value")).alias(f))
        else:
            n = F.when(F.col(f"_ok_{f}"), F.col(f"_n_{f}"))
            out.append((n.try_cast("int") if f == "property" else n).alias(f))
    return out


def _domain_reason() -> Column:
    """Why the storage columns cannot hold a complete message, or null if they can."""
    checks: list[tuple[Column, str]] = [(F.col("id").isNull(), "id is null")]
    for f in READING_FIELDS:
        checks.append((F.col(f).isNotNull() & ~F.col(f"_ok_{f}"), f"{f} is not numeric"))
    for f in INTEGER_FIELDS:
        n = F.col(f"_n_{f}")
        lo, hi = (PROPERTY_MIN, PROPERTY_MAX) if f == "property" else (0, UNSIGNED_MAX)
        checks.append((F.col(f).isNotNull() & (n.isNull() | (n < lo) | (n > hi)), f"{f} out of range {lo}..{hi}"))
    checks.append((F.col("value").isNotNull() & ~is_finite(F.col("_v_value")), "value is not finite"))
    first = F.when(checks[0][0], F.lit(checks[0][1]))
    return reduce(lambda acc, c: acc.when(c[0], F.lit(c[1])), checks[1:], first)


def validate_domain(decoded: DataFrame) -> DataFrame:
    """(position, valid, reason) for well-formed messages with all seven keys.

    `decoded` should carry `booleans` (see `decode_messages`); without it, no field
    counts as a JSON boolean.
    """
    if "booleans" not in decoded.columns:
        decoded = decoded.withColumn("booleans", F.array().cast("array<string>"))
    complete = decoded.where(~F.col("malformed") & (F.size("missing") == 0))
    checked = _with_numbers(complete).select(*MESSAGE_KEY, _domain_reason().alias("reason"))
    return checked.select(*MESSAGE_KEY, F.col("reason").isNull().alias("valid"), "reason")


def classify(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message with `check` (the first failing check before deduplication),
    `reason` and the seven coerced reading columns.

    `check` is one of malformed, missing_field, invalid or candidate.  `keep` names the
    message columns to return; all by default.
    """
    cols = keep or messages.columns
    decoded = _with_numbers(decode_messages(messages, keep=cols, booleans=True))
    first = missing_field(F.col("missing"))
    staged = decoded.select("*", first.alias("_missing_field"), _domain_reason().alias("_domain"))
    check = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("_missing_field").isNotNull(), F.lit("missing_field"))
        .when(F.col("_domain").isNotNull(), F.lit("invalid"))
        .otherwise(F.lit("candidate"))
    )
    reason = (
        F.when(F.col("malformed"), F.lit("payload is not one JSON object"))
        .when(F.col("_missing_field").isNotNull(), F.concat(F.lit("Missing field: "), F.col("_missing_field")))
        .otherwise(F.col("_domain"))
    )
    return staged.select(*cols, check.alias("check"), reason.alias("reason"), *_typed())


def first_arrivals(candidates: DataFrame) -> DataFrame:
    """(id, topic_partition, topic_offset) of the first candidate per id in arrival order."""
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("_a")
    return candidates.groupBy("id").agg(first).select(
        "id", F.col("_a.topic_partition").alias("topic_partition"), F.col("_a.topic_offset").alias("topic_offset")
    )


def ingest_outcomes(messages: DataFrame, materialize: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Every message with `status` and `reason` (null when stored), plus typed fields.

    The classified messages feed both the first-arrival aggregation and the final
    labels; with `materialize` they are checkpointed once, so the payload decoder
    runs once per message and a lost executor does not decode again.  `keep` names the
    message columns to carry, the arrival order among them; without the payload much less
    is written.
    """
    classified = classify(messages, keep)
    if materialize:
        checkpoint_root(messages.sparkSession)
        classified = classified.checkpoint(eager=True)
    winners = first_arrivals(classified.where(F.col("check") == "candidate")).select(
        *MESSAGE_KEY, F.lit(True).alias("_first")
    )
    labelled = classified.join(winners, MESSAGE_KEY, "left")
    status = F.when(F.col("check") != "candidate", F.col("check")).when(
        F.col("_first").isNull(), F.lit("duplicate")
    ).otherwise(F.lit("stored"))
    reason = F.when(F.col("check") != "candidate", F.col("reason")).when(
        F.col("_first").isNull(), F.lit("an earlier valid message has this id")
    )
    return labelled.select(*(keep or messages.columns), status.alias("status"), reason.alias("reason"), *READING_FIELDS)


def accepted(outcomes: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Stored messages as readings placed by id hash."""
    return outcomes.where(F.col("status") == "stored").select(*READING_FIELDS, md5_shard("id", shards).alias("shard"))


def rejected(outcomes: DataFrame) -> DataFrame:
    """Messages that were not stored, with payload, status and reason."""
    return outcomes.where(F.col("status") != "stored").select(*MESSAGE_KEY, "payload", "status", "reason")


def reconciliation(outcomes: DataFrame) -> DataFrame:
    """(status, messages) for all five statuses, zero where none."""
    spark = outcomes.sparkSession
    counts = outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))
    every = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    return every.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages")
    )


def _among(store: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of `ids` that `store` holds, as `stored_id`.

    The new ids are written first, so that a small batch is broadcast past the store,
    which is then scanned once and not shuffled.
    """
    wanted = saved(ids.select(F.col("id").alias("stored_id")), "new-ids")
    return store.join(wanted, F.col("id") == F.col("stored_id")).select("stored_id").distinct()


def deduplicate_ids(messages: DataFrame, store: DataFrame) -> DataFrame:
    """(id, topic_partition, topic_offset) of first valid messages whose id is not stored."""
    candidates = classify(messages).where(F.col("check") == "candidate")
    firsts = saved(first_arrivals(candidates), "first-arrivals")
    return firsts.join(_among(store, firsts), F.col("id") == F.col("stored_id"), "left_anti")


def refuse_stored(outcomes: DataFrame, store: DataFrame) -> DataFrame:
    """`outcomes`, where rows to be stored whose id `store` already holds become duplicates."""
    checkpoint_root(outcomes.sparkSession)
    outcomes = outcomes.checkpoint()
    known = saved(_among(store, outcomes.where(F.col("status") == "stored")), "stored-ids")
    joined = outcomes.join(known, F.col("id") == F.col("stored_id"), "left")
    refused = (F.col("status") == "stored") & F.col("stored_id").isNotNull()
    changed = {"status": F.when(refused, F.lit("duplicate")).otherwise(F.col("status")),
               "reason": F.when(refused, F.lit(ALREADY_STORED)).otherwise(F.col("reason"))}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in outcomes.columns])


def arrival_lag(messages: DataFrame) -> DataFrame:
    """Per publisher, how far broker time trails the readings' event time.

    Over valid messages (re-sent copies included, as they arrive): lag seconds =
    sent_at - timestamp, with exact linear-interpolation percentiles p50, p90 and
    p99 and the largest lag.  Producers that replay old data show lags far beyond
    any watermark, which is why the ingest stream uses none.
    """
    lags = classify(messages).where(F.col("check") == "candidate").select(
        "publisher", (F.unix_seconds(F.col("sent_at")) - F.col("timestamp")).cast("double").alias("lag_seconds")
    )
    # Both aggregations read the lags; checkpointing them decodes each payload once.
    checkpoint_root(messages.sparkSession)
    lags = lags.checkpoint(eager=True)
    ps = percentiles(lags, "publisher", "lag_seconds", (50, 90, 99), prefix="p")
    extremes = lags.groupBy("publisher").agg(F.max("lag_seconds").alias("max_lag_seconds"))
    return ps.join(extremes, "publisher").select(
        "publisher",
        F.col("n").cast("long").alias("messages"),
        F.col("p50").alias("p50_lag_seconds"),
        F.col("p90").alias("p90_lag_seconds"),
        F.col("p99").alias("p99_lag_seconds"),
        "max_lag_seconds",
    )
