"""Laws that hold for every input: round trips, partition settings, ingest totals."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from wattlake.operators import layout, messages
from wattlake.plans import energy as energy_jobs
from wattlake.plans import messages as message_jobs
from wattlake.schema import MESSAGE_KEY, READING_FIELDS
from wattlake.sources import documents


def test_decoding_undoes_encoding(spark, sf_mid):
    encoded = message_jobs.encode_messages(spark, sf_mid)
    as_topic = encoded.select(
        F.col("shard").alias("topic_partition"), F.col("id").alias("topic_offset"), F.lit(1).alias("publisher"),
        F.current_timestamp().alias("sent_at"), "payload",
    )
    decoded = messages.classify(as_topic).where(F.col("check") == "candidate").select(*READING_FIELDS)
    original = spark.read.parquet(os.path.join(sf_mid, "shard_readings.parquet"))
    valid = original.where(F.col("property").between(-128, 127)).select(*READING_FIELDS)
    assert decoded.exceptAll(valid).count() == 0 and valid.exceptAll(decoded).count() == 0


def test_results_do_not_depend_on_partition_settings(spark, sf_mid, tmp_out):
    per_setting = energy_jobs.with_parallelism(spark, sf_mid, f"{tmp_out}/p")
    base = energy_jobs.average_load_per_plug(spark, sf_mid)
    names = [r.experiment for r in per_setting.select("experiment").distinct().collect()]
    assert len(names) == 3
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for name in names:
        rows = per_setting.where(F.col("experiment") == name).drop("experiment")
        got = {tuple(r[:3]): r[3] for r in rows.collect()}
        want = {tuple(r[:3]): r[3] for r in base.collect()}
        assert got.keys() == want.keys()
        assert all(abs((got[k] or 0) - (want[k] or 0)) < 1e-9 for k in got)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_accepted_plus_rejected_is_the_input(spark, sf_mid, tmp_out):
    stored = message_jobs.ingest_messages(spark, sf_mid, f"{tmp_out}/ingest").count()
    rejects = spark.read.parquet(f"{tmp_out}/ingest/rejects")
    total = spark.read.parquet(os.path.join(sf_mid, "plug_messages.parquet")).count()
    assert stored + rejects.count() == total
    assert rejects.select(*MESSAGE_KEY).distinct().count() == rejects.count()
    again = message_jobs.ingest_messages(spark, sf_mid, f"{tmp_out}/ingest")
    assert again.count() == stored


def test_random_placement_stays_in_range(spark, sf_mid):
    readings = spark.read.parquet(os.path.join(sf_mid, "shard_readings.parquet"))
    placed = layout.place_randomly(readings, 5, seed=7)
    stats = placed.agg(F.min("shard"), F.max("shard"), F.count_distinct("shard")).first()
    assert tuple(stats) == (0, 4, 5) and placed.count() == readings.count()


def test_result_files_on_disk(spark, tmp_out):
    # Made-up result files in the three shapes, plus a combined file that is skipped.
    os.makedirs(f"{tmp_out}/results/run-1")
    files = {
        "run-1/A_results.json": {"config": {"M": 4, "R": 2, "name": "A"}, "execution_times": [3.0, 1.0]},
        "run-1/B_results.json": {"experiment_name": "B", "parameters": {"M": 8, "R": 1}, "execution_times": [], "timestamp": 1.0},
        "run-1/C_results.json": {"config": {"M": 1, "R": 1, "name": "C"}, "note": "no timings"},
        "run-1/all_experiments_results.json": {"A": {"execution_times": [9.0]}},
    }
    for name, body in files.items():
        with open(f"{tmp_out}/results/{name}", "w", encoding="utf-8") as fh:
            json.dump(body, fh, indent=2)
    docs = documents.read_document_files(spark, f"{tmp_out}/results")
    got = sorted((r.experiment, r.position, r.execution_time, r.M, r.R) for r in documents.document_timings(docs).collect())
    assert got == [("A", 0, 3.0, 4, 2), ("A", 1, 1.0, 4, 2)]
