"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "riskweave") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster has to name a shared folder there. Only a session whose tasks run in its own
    process gets a private temporary folder when none is named.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            return jdir.get()
        if not re.fullmatch(r"local(\[.*\])?", conf.get("spark.master", "local")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="riskweave-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def state_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for a job's own state (streams, stores)."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/" + name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that go to Python at a time where they hold whole texts.
FEW_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings for what runs inside; the ones before come back afterwards."""
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def side_by_side(spark: SparkSession, works: list[Callable[[], object]], most: int = 6) -> list:
    """What each of the functions returns, in order; the Spark jobs of up to ``most`` of them run at the same time.

    Fitting a model takes many short jobs, which leave most of a cluster idle when they run one by one.
    """
    with ThreadPoolExecutor(most) as pool:
        return list(pool.map(lambda work: work(), [inheritable_thread_target(spark)(work) for work in works]))


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later branches then scan a columnar table (with column pruning and filter
    pushdown) instead of recomputing the lineage; the write also cuts the
    lineage for executor loss.
    """
    spark = df.sparkSession
    path = state_dir(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
