"""Session helpers: table folders, working folders and scoped settings."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


_SOURCES: dict[str, Callable[[SparkSession], DataFrame]] = {}
_OWN_FOLDERS: set[str] = set()


@contextlib.contextmanager
def table_sources(sources: dict[str, Callable[[SparkSession], DataFrame]]) -> Iterator[None]:
    """Run a block in which the named tables are read by their own functions."""
    before = dict(_SOURCES)
    _SOURCES.update(sources)
    try:
        yield
    finally:
        _SOURCES.clear()
        _SOURCES.update(before)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table `name`: from its own source if it has one, else `<tables_dir>/<name>.parquet`."""
    if name in _SOURCES:
        return _SOURCES[name](spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the setting names storage that every executor can reach, and it
    must be set.  Only a local session without the setting gets a fresh folder under
    the system temporary directory, registered so later calls in the session agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        conf_dir = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved_in(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """`df` written to a new folder below the shared working folder and read back, and that folder."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    _OWN_FOLDERS.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared working folder and read back.

    This ends its lineage and makes its size known, so that the planner broadcasts it
    only if it is small.
    """
    return saved_in(df, name)[0]


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that `saved_in` made in this run."""
    _OWN_FOLDERS.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with a session setting, restoring it afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffle_partitions(spark: SparkSession, partitions: int | None) -> contextlib.AbstractContextManager[None]:
    """Run a block with `spark.sql.shuffle.partitions` set, unless `partitions` is None."""
    if partitions is None:
        return contextlib.nullcontext()
    return setting(spark, "spark.sql.shuffle.partitions", str(int(partitions)))


@contextlib.contextmanager
def input_splits(spark: SparkSession, least: int | None) -> Iterator[None]:
    """Run a block in which tables of 1 MB a split or more are read in at least `least` splits."""
    with contextlib.ExitStack() as settings:
        if least:
            # Spark aims at this number and may fall short of it by rounding, so it is asked for twice as many.
            settings.enter_context(setting(spark, "spark.sql.files.minPartitionNum", str(2 * int(least))))
            settings.enter_context(setting(spark, "spark.sql.files.openCostInBytes", str(1 << 20)))
        yield


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame with fewer input partitions than the cluster has cores.

    Used in front of Python helpers: a small input read as one split would run on
    one core.  Large inputs already have many splits and pass through unchanged, and so
    do streams, whose micro-batches are planned by the stream.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
