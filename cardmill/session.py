"""Session construction and shared working folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Documents that a Python worker gets at once. They are whole texts, so a batch of Spark's usual size takes much memory.
TEXTS_AT_ONCE = 1000


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "cardmill") -> SparkSession:
    """A session with the settings the catalogue jobs assume.

    AQE stays on so that joins against small dimensions become broadcast joins
    only after their runtime size is known, and skewed partitions are split.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can reach.
    Where it is unset, a session whose executors run in this process gets a
    temporary folder; any other session is refused, because executors would
    write to disks that the others cannot read.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        base = tempfile.mkdtemp(prefix="cardmill-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cardmill/{purpose}-{uuid.uuid4().hex[:16]}"


def materialize(df, path: str, partitions: int | None = None):
    """Write ``df`` to ``path`` (Parquet) and read it back.

    Used where one input feeds many outputs: it cuts the lineage, so a lost
    executor recomputes from the written table, and later stages read the
    result instead of recomputing it.
    """
    spark = df.sparkSession
    if partitions:
        df = df.repartition(partitions)
    df.write.parquet(path)
    return spark.read.parquet(path)


def send_few_texts(spark: SparkSession) -> None:
    """Lower the session's batch size for Python functions to ``TEXTS_AT_ONCE``, unless it is lower already."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if not 0 < now <= TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))
