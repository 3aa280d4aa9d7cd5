"""Jobs that follow plugs and houses over time, and reference SQL (DuckDB dialect) over the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import households
from wattlake.session import read_table

READINGS = "shard_readings"


def load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each house's load two hours ahead, from its current and its usual load, next to what came."""
    return households.load_forecast(read_table(spark, tables_dir, READINGS))


def load_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per house and hour, the share of plugs that draw more than is typical."""
    return households.load_outliers(read_table(spark, tables_dir, READINGS))


def plug_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, counter resets and silences of every plug."""
    return households.plug_health(read_table(spark, tables_dir, READINGS))


_HOURLY = """
v AS (SELECT house_id, household_id, plug_id, timestamp - timestamp % 3600 AS hour_start, value FROM shard_readings
      WHERE property = 1 AND timestamp IS NOT NULL AND value IS NOT NULL
        AND house_id IS NOT NULL AND household_id IS NOT NULL AND plug_id IS NOT NULL)"""

LOAD_FORECAST_SQL = f"""
WITH {_HOURLY},
p AS (SELECT house_id, household_id, plug_id, hour_start, avg(value) AS load FROM v GROUP BY ALL),
h AS (SELECT house_id, hour_start, sum(load) AS load FROM p GROUP BY ALL),
f AS (SELECT h.house_id, h.hour_start + 7200 AS hour_start, any_value(h.load) AS load, median(e.load) AS usual
      FROM h LEFT JOIN h e ON e.house_id = h.house_id AND e.hour_start < h.hour_start + 7200
        AND (h.hour_start + 7200 - e.hour_start) % 86400 = 0
      GROUP BY h.house_id, h.hour_start)
SELECT f.house_id, f.hour_start, f.usual, coalesce((f.load + f.usual) / 2, f.load) AS forecast, h.load AS actual
FROM f LEFT JOIN h ON h.house_id = f.house_id AND h.hour_start = f.hour_start
"""

LOAD_OUTLIERS_SQL = f"""
WITH {_HOURLY},
t AS (SELECT hour_start, median(value) AS typical_load FROM v GROUP BY ALL),
p AS (SELECT house_id, household_id, plug_id, hour_start, median(value) AS own FROM v GROUP BY ALL)
SELECT house_id, hour_start, typical_load, count(*) AS plugs, count(*) FILTER (own > typical_load) AS plugs_above,
       count(*) FILTER (own > typical_load) / count(*) AS share
FROM p JOIN t USING (hour_start) GROUP BY ALL
"""

PLUG_HEALTH_REPORT_SQL = """
WITH r AS (SELECT *, coalesce(house_id, -1) AS a, coalesce(household_id, -1) AS b, coalesce(plug_id, -1) AS c FROM shard_readings),
s AS (SELECT a, b, c, timestamp, lead(timestamp) OVER (PARTITION BY a, b, c ORDER BY timestamp) - timestamp AS gap
      FROM (SELECT DISTINCT a, b, c, timestamp FROM r WHERE timestamp IS NOT NULL)),
g AS (SELECT a, b, c, max(gap) AS longest_silence FROM s GROUP BY ALL),
q AS (SELECT a, b, c, longest_silence, min(timestamp) AS silent_from FROM s JOIN g USING (a, b, c) WHERE gap = longest_silence GROUP BY ALL),
w AS (SELECT a, b, c, value < lag(value) OVER (PARTITION BY a, b, c ORDER BY timestamp, value) AS reset
      FROM r WHERE property = 0 AND timestamp IS NOT NULL AND value IS NOT NULL),
n AS (SELECT a, b, c, count(*) FILTER (reset) AS counter_resets FROM w GROUP BY ALL)
SELECT any_value(house_id) AS house_id, any_value(household_id) AS household_id, any_value(plug_id) AS plug_id, count(*) AS readings,
       count(*) FILTER (value IS NULL) AS null_values, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       (SELECT max(timestamp) FROM shard_readings) - max(timestamp) AS quiet_for, any_value(longest_silence) AS longest_silence,
       any_value(silent_from) AS silent_from, coalesce(any_value(counter_resets), 0) AS counter_resets
FROM r LEFT JOIN q USING (a, b, c) LEFT JOIN n USING (a, b, c) GROUP BY a, b, c
"""
