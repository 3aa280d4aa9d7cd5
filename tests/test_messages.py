"""Message decoding, validation, outcomes and deduplication on made-up payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattlake.functions.json_codec import PLAIN_OBJECT, decode_one, with_decoded
from wattlake.operators import messages
from wattlake.schema import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 4, 1, 0, 0, 0)


def valid(id_=1, **over):
    fields = {"id": id_, "timestamp": 100, "value": 1.5, "property": 1, "plug_id": 0, "household_id": 0, "house_id": 0}
    fields.update(over)
    import json

    return json.dumps(fields)


# Made-up message payloads, one per ingest rule.
CASES = [
    ("plain", valid(1), "stored"),
    ("extra key", valid(2, debug="x" * 50), "stored"),
    ("null value", valid(3, value=None), "stored"),
    ("numeric string", valid(4, plug_id="7"), "stored"),
    ("property 2", valid(5, property=2), "stored"),
    ("largest id", valid(4294967295), "stored"),
    ("boolean property", valid(6, property=True), "stored"),
    ("quoted true", valid(16, property="true"), "invalid"),
    ("fraction", valid(7, household_id=3.7), "stored"),
    ("missing two", '{"id": 8, "timestamp": 1, "property": 1, "plug_id": 0, "household_id": 0}', "missing_field"),
    ("wrong case", '{"id": 9, "timestamp": 1, "Value": 1, "property": 1, "plug_id": 0, "household_id": 0, "house_id": 0}', "missing_field"),
    ("null id", valid(None), "invalid"),
    ("negative house", valid(10, house_id=-1), "invalid"),
    ("id too large", valid(4294967296), "invalid"),
    ("text value", valid(11, value="abc"), "invalid"),
    ("nan value", '{"id": 12, "timestamp": 1, "value": NaN, "property": 1, "plug_id": 0, "household_id": 0, "house_id": 0}', "invalid"),
    ("property too large", valid(13, property=300), "invalid"),
    ("resent copy", valid(1), "duplicate"),
    ("broken", "{oops", "malformed"),
    ("trailing brace", valid(14) + "}", "malformed"),
    ("array", "[1, 2]", "malformed"),
    ("json null", "null", "malformed"),
    ("empty", "", "malformed"),
    ("truncated", valid(15)[:-3], "malformed"),
    ("no payload", None, "malformed"),
]


AT = {label: i for i, (label, _, _) in enumerate(CASES)}


@pytest.fixture()
def topic(spark):
    rows = [(0, i, 1, T0 + dt.timedelta(seconds=i), p) for i, (_, p, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_one_keeps_numbers_as_written():
    malformed, missing, *fields, booleans = decode_one('{"id": 3.70, "value": NaN, "plug_id": "7", "property": true}')
    assert not malformed
    assert missing == "timestamp,household_id,house_id"
    assert fields[0] == "3.70" and fields[2] == "NaN" and fields[3] == "true" and fields[4] == "7"
    assert booleans == "property"


# Made-up payloads that Spark's JSON functions and a strict parser could read differently.
ODD_PAYLOADS = [
    '{"id": 3.70, "value": 1e400, "plug_id": "7"}', '{"id": 12345678901234567890123, "value": 0.1000000000000000000001, "id": null}',
    '{"id":1,"id":2}', "{}", ' {"id" : "a b" }\n', '{"id":-0}', '{"id": "é x", "ID": 3}', '{"id":01}', '{"a":1}x', '{"id":"\x01"}', '{"id":NaN}',
    '{"id":true, "value": "true"}', '{"id":[1]}', '{"":1}', '{"id": 1E+5, "value": 1.50e-3}', '{"id":"1,\'x"}', '{"id":" 7 "}', '{"a": "b", "c": ": 5", "id": 4}',
    '{"id": "x: 5, 7", "value": 2}', '{"id": "a\\"b"}', '{"id": 1,}', '{"note": {"id": 5}}', '{"id" 1}', '{"timestamp":"2020-01-01"}', '"text"', "7", "", None,
    "{" + ",".join(f'"k{i}": {i}' for i in range(60)) + "}",
]


def test_payloads_are_decoded_alike_in_and_outside_python(spark):
    decoded = with_decoded(spark.createDataFrame([(p,) for p in ODD_PAYLOADS], "payload string"), ["payload"], "d")
    for row in decoded.collect():
        assert tuple(row.d) == decode_one(row.payload), row.payload


def test_plain_payloads_need_no_python(spark):
    plain = spark.createDataFrame([(p,) for _, p, status in CASES if status == "stored"], "payload string").where(F.col("payload").rlike(PLAIN_OBJECT))
    assert plain.count() >= 7


def test_outcomes_follow_the_checks_in_order(topic):
    got = {r.topic_offset: (r.status, r.reason) for r in messages.ingest_outcomes(topic, materialize=False).collect()}
    for i, (label, _, status) in enumerate(CASES):
        assert got[i][0] == status, label
    assert got[AT["missing two"]][1] == "Missing field: value"
    assert got[AT["wrong case"]][1] == "Missing field: value"


def test_accepted_fields_are_coerced(topic):
    rows = {r.id: r for r in messages.accepted(messages.ingest_outcomes(topic, materialize=False)).collect()}
    assert rows[4].plug_id == 7 and rows[6].property == 1 and rows[7].household_id == 3
    assert rows[3].value is None and rows[4294967295].id == 4294967295
    assert all(0 <= r.shard < 5 for r in rows.values())


def test_validate_required_and_domain(topic):
    decoded = messages.decode_messages(topic, booleans=True)
    required = {r.topic_offset: r.missing_field for r in messages.validate_required(decoded).collect()}
    assert required[AT["missing two"]] == "value" and required[AT["plain"]] is None
    assert AT["broken"] not in required
    domain = {r.topic_offset: r.valid for r in messages.validate_domain(decoded).collect()}
    assert domain[AT["plain"]] and domain[AT["numeric string"]] and domain[AT["boolean property"]]
    for label in ["null id", "negative house", "text value", "nan value", "quoted true", "property too large"]:
        assert not domain[AT[label]], label
    assert AT["missing two"] not in domain


def test_reconciliation_adds_up(topic):
    got = {r.status: r.messages for r in messages.reconciliation(messages.ingest_outcomes(topic)).collect()}
    assert set(got) == set(messages.STATUSES)
    assert sum(got.values()) == len(CASES)
    assert got["duplicate"] == 1 and got["malformed"] == 7


def test_first_arrival_wins_and_stored_ids_are_dropped(spark, topic):
    store = spark.createDataFrame([(2,), (5,)], "id bigint")
    got = {r.id: r.topic_offset for r in messages.deduplicate_ids(topic, store).collect()}
    assert got[1] == 0
    assert 2 not in got and 5 not in got and 10 not in got


def test_arrival_lag_percentiles(spark):
    import numpy as np

    # Made-up messages of two producers with known lags (event time 1000 s before 2026-04-01).
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    lags = {1: [5, 1, 3, 100, 7], 2: [60, 60, 61]}
    rows, off = [], 0
    for pub, ls in lags.items():
        for lag in ls:
            rows.append((0, off, pub, T0, valid(off + 1, timestamp=base - lag)))
            off += 1
    rows.append((0, off, 1, T0, "{oops"))
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.publisher: r for r in messages.arrival_lag(df).collect()}
    for pub, ls in lags.items():
        r = got[pub]
        assert r.messages == len(ls) and r.max_lag_seconds == max(ls)
        for p, v in [(50, r.p50_lag_seconds), (90, r.p90_lag_seconds), (99, r.p99_lag_seconds)]:
            assert v == pytest.approx(float(np.percentile(ls, p)))


def test_new_readings_skip_stored_ids_and_keep_first_arrival(spark):
    from wattlake.schema import STORE_SCHEMA

    # Made-up store and topic: id 2 is stored already, id 3 arrives twice.
    store = spark.createDataFrame([(2, 1, 1.0, 1, 0, 0, 0, 4)], STORE_SCHEMA)
    rows = [
        (0, 0, 1, T0, valid(1)),
        (0, 1, 1, T0 + dt.timedelta(seconds=1), valid(2)),
        (1, 0, 2, T0 + dt.timedelta(seconds=3), valid(3, value=9.0)),
        (1, 1, 2, T0 + dt.timedelta(seconds=2), valid(3, value=4.0)),
        (1, 2, 2, T0 + dt.timedelta(seconds=4), "{oops"),
    ]
    topic = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    checked = messages.refuse_stored(messages.ingest_outcomes(topic, materialize=False), store)
    added = {r.id: r for r in messages.accepted(checked).collect()}
    assert [r.reason for r in checked.where("id = 2").collect()] == [messages.ALREADY_STORED]
    assert sorted(added) == [1, 3] and added[3].value == 4.0


def _tables(spark, root, payloads, stored=()):
    """A tables folder with made-up messages and stored readings."""
    from wattlake.schema import STORE_SCHEMA

    rows = [(0, i, 1, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("overwrite").parquet(f"{root}/plug_messages.parquet")
    store = [(i, 1, 1.0, 0, 0, 0, 0, 4) for i in stored]
    spark.createDataFrame(store, STORE_SCHEMA).write.mode("overwrite").parquet(f"{root}/shard_readings.parquet")
    return root


@pytest.mark.parametrize("job", ["ingest_messages", "merge_new_readings"])
def test_every_run_appends_and_repeats_add_nothing(spark, tmp_out, job):
    from wattlake.plans import messages as jobs

    run, out = getattr(jobs, job), f"{tmp_out}/out"
    kept = [9] if job == "merge_new_readings" else []
    one = _tables(spark, f"{tmp_out}/one", [valid(1)], stored=[9])
    two = _tables(spark, f"{tmp_out}/two", [valid(2), valid(1)], stored=[9])
    for tables, batch, ids in ((one, None, [1]), (two, None, [1, 2]), (two, None, [1, 2]), (one, "again", [1, 2]), (one, "again", [1, 2])):
        assert sorted(r.id for r in run(spark, tables, out, batch).collect()) == sorted(ids + kept)
    refused = spark.read.parquet(f"{out}/rejects").where("reason = 'id already stored'")
    assert refused.count() == 4


def test_merged_readings_count_in_total_work(spark, tmp_out):
    from wattlake.plans import messages as jobs

    tables = _tables(spark, f"{tmp_out}/t", [valid(1, property=0, value=7.5), valid(9, property=0, value=99.0)], stored=[9])
    got = jobs.messages_to_total_work(spark, tables, f"{tmp_out}/out").collect()
    assert sum(r.total_work for r in got) == pytest.approx(8.5 if len(got) == 2 else 7.5)


def test_half_a_surrogate_pair_does_not_stop_the_ingest(spark):
    # Deliberately damaged text, made up for this test.
    payloads = [valid(1).replace('"value"', '"note": "\\udc00", "value"'), '{"id": "\\ud800", "timestamp": 1, "value": 1, "property": 1, "plug_id": 1, "household_id": 1, "house_id": 1}', valid(3)]
    topic = spark.createDataFrame([(0, i, 1, T0, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)
    assert [r.status for r in messages.ingest_outcomes(topic).orderBy("topic_offset").collect()] == ["stored", "invalid", "stored"]
