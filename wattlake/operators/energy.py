"""Energy analytics over stored readings.

The two analyses of the project:

* average load per plug: the mean of the load readings (property 1) of every plug;
* total work per house: per plug the highest work-counter reading (property 0),
  summed per house.

A plug is the triple (house_id, household_id, plug_id).  Grouping keeps null key
parts as their own groups, as SQL GROUP BY does.  Both analyses are single
hash aggregations with map-side partial aggregation, so a plug that holds a large
share of all rows is pre-aggregated in every scan task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.schema import LOAD, PLUG_KEY, WORK


def filter_measurement(readings: DataFrame, kind: int = LOAD) -> DataFrame:
    """Rows whose `property` equals `kind` (1 load, 0 work); all columns kept."""
    return readings.where(F.col("property") == F.lit(int(kind)))


def average_load_per_plug(readings: DataFrame) -> DataFrame:
    """(house_id, household_id, plug_id, average_load) over load readings.

    Every reading counts once (not weighted by time), zeros included, nulls skipped.
    """
    return (
        filter_measurement(readings, LOAD)
        .groupBy(*PLUG_KEY)
        .agg(F.avg("value").alias("average_load"))
    )


def latest_work_per_plug(readings: DataFrame) -> DataFrame:
    """(plug key, latest_work, latest_timestamp) over work readings.

    `latest_work` is the highest counter value, which after a counter reset is not
    the value at `latest_timestamp`; the two maxima are taken independently.
    """
    return (
        filter_measurement(readings, WORK)
        .groupBy(*PLUG_KEY)
        .agg(
            F.max(F.col("value").cast("double")).alias("latest_work"),
            F.max("timestamp").alias("latest_timestamp"),
        )
    )


def total_work_per_house(readings: DataFrame) -> DataFrame:
    """(house_id, total_work): the sum of the plugs' highest counter values."""
    plugs = (
        filter_measurement(readings, WORK)
        .groupBy(*PLUG_KEY)
        .agg(F.max(F.col("value").cast("double")).alias("latest_work"))
    )
    return plugs.groupBy("house_id").agg(F.sum("latest_work").alias("total_work"))


def daily_energy(readings: DataFrame) -> DataFrame:
    """(house_id, day, energy_kwh): what each house used per UTC day, from its work counters.

    A reading adds its value minus the plug's previous one or, after a counter reset, its own
    value; a plug's first reading adds 0.  Readings with a null are left out.  Rows are
    ordered per plug and day, and days are joined up by their first and last reading, so a
    plug with a long history is spread over as many tasks as it has days.
    """
    work = filter_measurement(readings, WORK).dropna(subset=["timestamp", "value", *PLUG_KEY])
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    work = work.select(*PLUG_KEY, day.alias("day"), "timestamp", "value")

    def added(value: Column, before: Column) -> Column:
        return F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)

    in_day = Window.partitionBy(*PLUG_KEY, "day").orderBy("timestamp", "value")
    reading = F.struct("timestamp", "value")
    days = work.withColumn("added", added(F.col("value"), F.lag("value").over(in_day))).groupBy(*PLUG_KEY, "day").agg(
        F.sum("added").alias("added"), F.min(reading).alias("first"), F.max(reading).alias("last")
    )
    last = F.lag("last.value").over(Window.partitionBy(*PLUG_KEY).orderBy("day"))
    overnight = days.withColumn("overnight", added(F.col("first.value"), last))
    return overnight.groupBy("house_id", "day").agg(F.sum(F.col("added") + F.col("overnight")).alias("energy_kwh"))


def dataset_counts(readings: DataFrame) -> DataFrame:
    """One row: readings, load_plugs and work_houses.

    Readings are reduced to one row per plug and kind, and then per house and kind,
    before they are counted.  A null key part is a value of its own, which keeps the
    counts equal to the row counts of the two analyses.
    """
    plugs = readings.groupBy(*PLUG_KEY, "property").agg(F.count(F.lit(1)).alias("n"))
    houses = plugs.groupBy("house_id", "property").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("plugs"))
    return houses.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("readings"),
        F.coalesce(F.sum(F.when(F.col("property") == LOAD, F.col("plugs"))), F.lit(0)).alias("load_plugs"),
        F.count_if(F.col("property") == WORK).alias("work_houses"),
    )


def sort_by_key(result: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending order by the grouping key, nulls first (a range-partitioned sort)."""
    return result.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
