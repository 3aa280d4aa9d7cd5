"""Analyses that follow plugs and houses over time: forecasts, unusual load, and the state of meters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.energy import filter_measurement
from wattlake.operators.joins import lookup_join
from wattlake.operators.runs import percentiles
from wattlake.schema import LOAD, PLUG_KEY, WORK
from wattlake.session import saved

HOUR, DAY = 3600, 86400
EARLIER = (Window.unboundedPreceding, -1)


def hourly_values(readings: DataFrame) -> DataFrame:
    """Load readings without nulls, with the start of their UTC hour: plug key, `hour_start`, `value`."""
    loads = filter_measurement(readings, LOAD).dropna(subset=["timestamp", "value", *PLUG_KEY])
    return loads.select(*PLUG_KEY, (F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR))).alias("hour_start"), "value")


def median_of(values: Column) -> Column:
    """Median of an array; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = (F.get(ordered, F.floor((n - i) / 2).cast("int")) for i in (1, 0))
    return F.when(n > 0, (low + high) / 2)


def load_forecast(readings: DataFrame, hours_ahead: int = 2) -> DataFrame:
    """(house_id, hour_start, usual, forecast, actual): each house's load some hours ahead of every hour with load.

    A house's load in an hour is the sum of its plugs' means.  `usual` is the median of the loads at
    the same time on all earlier days, and the forecast lies halfway between it and the current
    load.  Hours without load are skipped.  Readings are reduced to one row per plug and hour before
    they meet, and a series has one value a day.
    """
    plugs = hourly_values(readings).groupBy(*PLUG_KEY, "hour_start").agg(F.avg("value").alias("load"))
    loads = plugs.groupBy("house_id", "hour_start").agg(F.sum("load").alias("load"))
    # What each hour brought, and what was known when it was forecast.
    sides = F.inline(F.array(
        F.struct(F.col("hour_start").alias("hour_start"), F.col("load").alias("actual"), F.lit(None).cast("double").alias("current")),
        F.struct((F.col("hour_start") + hours_ahead * HOUR).alias("hour_start"), F.lit(None).cast("double").alias("actual"), F.col("load").alias("current")),
    ))
    hours = loads.select("house_id", sides).groupBy("house_id", "hour_start").agg(F.max("actual").alias("actual"), F.max("current").alias("current"))
    same_time = Window.partitionBy("house_id", F.pmod("hour_start", F.lit(DAY))).orderBy("hour_start").rowsBetween(*EARLIER)
    usual = hours.withColumn("usual", median_of(F.collect_list("actual").over(same_time))).where("current IS NOT NULL")
    forecast = F.coalesce((F.col("current") + F.col("usual")) / 2, "current")
    return usual.select("house_id", "hour_start", "usual", forecast.alias("forecast"), "actual")


def load_outliers(readings: DataFrame) -> DataFrame:
    """(house_id, hour_start, typical_load, plugs, plugs_above, share): how many plugs draw more than is typical.

    `typical_load` is the median of all readings of an hour; a plug is above if the median of its own
    readings in that hour is greater.  An hour's values are counted first and ranked by many tasks,
    so it may hold any number of readings.
    """
    values = hourly_values(readings)
    typical = percentiles(values, "hour_start", "value", (50,)).select("hour_start", F.col("p50").alias("typical_load"))
    plugs = values.groupBy(*PLUG_KEY, "hour_start").agg(F.median("value").alias("own"))
    judged = lookup_join(plugs, typical, ["hour_start"]).groupBy("house_id", "hour_start").agg(
        F.first("typical_load").alias("typical_load"), F.count(F.lit(1)).alias("plugs"), F.count_if(F.col("own") > F.col("typical_load")).alias("plugs_above"))
    return judged.select("*", (F.col("plugs_above") / F.col("plugs")).alias("share"))


def plug_health(readings: DataFrame) -> DataFrame:
    """Per plug, how complete and recent its readings are: missing values, counter resets and silences.

    A day of a plug is summed up by itself, and days are joined up by their first and last readings,
    so no task needs a plug's whole history.  Null parts of the key are values like any other; rows
    without a timestamp only count as readings.
    """
    work = (F.col("property") == WORK) & F.col("value").isNotNull() & F.col("timestamp").isNotNull()
    reading = F.struct("timestamp", "value")
    in_day = Window.partitionBy(*PLUG_KEY, "day").orderBy("timestamp", "value")
    rows = readings.select(*PLUG_KEY, "timestamp", "value", F.floor(F.col("timestamp") / DAY).alias("day"), F.when(work, F.col("value")).alias("counter"))
    rows = rows.withColumn("before", F.lag("timestamp").over(in_day)).withColumn(
        "counter_before", F.last("counter", ignorenulls=True).over(in_day.rowsBetween(*EARLIER)))

    def silence(start: Column, end: Column) -> Column:
        """Orders by length, and equally long ones by the earlier start."""
        return F.when(end > start, F.struct((end - start).alias("length"), (-start).alias("start")))

    days = rows.groupBy(*PLUG_KEY, "day").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.max(silence(F.col("before"), F.col("timestamp"))).alias("silence"),
        F.count_if(F.col("counter") < F.col("counter_before")).alias("resets"),
        F.min(F.when(F.col("counter").isNotNull(), reading))["value"].alias("first_counter"),
        F.max(F.when(F.col("counter").isNotNull(), reading))["value"].alias("last_counter"),
    )
    earlier = Window.partitionBy(*PLUG_KEY).orderBy("day").rowsBetween(*EARLIER)
    days = days.withColumn("before", F.max("last_seen").over(earlier)).withColumn("counter_before", F.last("last_counter", ignorenulls=True).over(earlier))
    overnight = silence(F.col("before"), F.col("first_seen"))
    plugs = saved(days.groupBy(*PLUG_KEY).agg(
        F.sum("readings").alias("readings"), F.sum("null_values").alias("null_values"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.max(F.greatest("silence", overnight)).alias("silence"),
        (F.sum("resets") + F.count_if(F.col("first_counter") < F.col("counter_before"))).alias("counter_resets"),
    ), "plug-health")
    newest = plugs.agg(F.max("last_seen")).first()[0]
    return plugs.select(
        *PLUG_KEY, "readings", "null_values", "first_seen", "last_seen", (F.lit(newest).cast("bigint") - F.col("last_seen")).alias("quiet_for"),
        F.col("silence.length").alias("longest_silence"), (-F.col("silence.start")).alias("silent_from"), "counter_resets")
