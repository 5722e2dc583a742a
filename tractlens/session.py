"""Session helpers shared by the command line, the benchmarks and the tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tractlens")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming progress and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). In
    local mode, where every task runs on this machine, an unset folder is
    replaced by a fresh temporary one; on a cluster it must be configured.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    path = tempfile.mkdtemp(prefix="tractlens-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any store Spark can read, or None if there is none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(place) if store.exists(place) else None


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in ``folder``; none if there is no such folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in store.listStatus(place)] if store.exists(place) else []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Tables directly below ``folder`` whose write was completed, in the order of their names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [s.getPath().toString() for s in store.listStatus(place)] if store.exists(place) else []
    return sorted(p for p in found if file_status(spark, f"{p}/_SUCCESS") is not None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    return checkpoint_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a job reads the same intermediate several times: the upstream
    plan runs once, lineage is cut, and a lost executor costs a re-read of
    the written copy instead of a recomputation of the whole pipeline.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_columns(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but in columns: far smaller for wide tables with few different values, and read by column."""
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid.uuid4()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
