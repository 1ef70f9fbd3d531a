"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and coalesces shuffle
# partitions from runtime sizes, and splits skewed join partitions (one
# merchant key can hold a large share of all sales).
#
# On a large cluster also raise ``spark.sql.shuffle.partitions`` to roughly
# (shuffled bytes / 256 MiB) and let AQE coalesce towards the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (running totals per merchant key) kept off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    Callers on a cluster usually pass no master and let ``spark-submit``
    decide; ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """``conf`` holds for what is written or started inside, then the earlier values again."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and outputs of a session.

    This is the checkpoint folder the cluster names in
    ``spark.checkpoint.dir``. Only when none is set (a laptop, a test) a
    private temporary folder is created and registered as checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all "
                               "executors share.")
        configured = tempfile.mkdtemp(prefix="tillscope-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder, for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, home: str | None, name: str) -> str:
    """Where a job leaves the output ``name``: below ``home``, where its next run
    finds it, or in a new folder when there is no home."""
    return f"{home.rstrip('/')}/{name}" if home else fresh_dir(spark, name.replace("/", "-"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Unlike a checkpoint, the read table has a known size, from which Spark
    decides whether a join may broadcast it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Unlike a cache, the saved partitions survive the loss of the executors
    that computed them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()
