"""A table kept as numbered versions with a commit log.

The current version and the one before it are kept, each in a folder of its
own (``root/v=0`` and ``root/v=1`` in turn); ``root/_commits`` is an append-only Parquet log with one row per committed version. A version
becomes visible only once its commit row is written, so a job stopped half
way leaves the previous version current, and a rerun simply writes the same
version number again. Readers never list folders: they read the small
commit log and then one version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillscope.session import saved

COMMITS = "_commits"
KEPT = 2


def _folder(root: str, version: int) -> str:
    return f"{root}/v={version % KEPT}"


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{COMMITS}")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Number of the latest committed version (``below`` a number, when given),
    or None for a new table."""
    log = _commits(spark, root)
    if log is None:
        return None
    if below is not None:
        log = log.where(F.col("version") < below)
    return log.agg(F.max("version")).first()[0]


def current_path(spark: SparkSession, root: str) -> str:
    """The folder of the current version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return _folder(root, version)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, root))


def _write(spark: SparkSession, root: str, df: DataFrame, version: int,
           partition_by: list[str] | None, log_mode: str) -> int:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_folder(root, version))
    entry = spark.range(1).select(F.lit(version).alias("version"),
                                  F.current_timestamp().alias("committed_at"))
    entry.write.mode(log_mode).parquet(f"{root}/{COMMITS}")
    return version


def create(spark: SparkSession, root: str, df: DataFrame,
           partition_by: list[str] | None = None) -> int:
    """Start a table at ``root`` with ``df`` as version 0, replacing any
    earlier table there."""
    return _write(spark, root, df, 0, partition_by, "overwrite")


def commit_version(spark: SparkSession, root: str, df: DataFrame,
                   partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version and commit it; returns its number.

    ``df`` may be computed from the current version: the new version goes
    to its own folder, so nothing is overwritten while it is being read.
    """
    previous = current_version(spark, root)
    version = 0 if previous is None else previous + 1
    return _write(spark, root, df, version, partition_by, "append")


def commit_changes(spark: SparkSession, root: str, df: DataFrame) -> bool:
    """Commit ``df`` unless it holds the same rows as the current version.

    Tells whether there was anything to commit. Rows are distinct."""
    new, current = saved(df, "next-version"), read_current(spark, root)
    if new.exceptAll(current).isEmpty() and current.exceptAll(new).isEmpty():
        return False
    commit_version(spark, root, new)
    return True


def upsert_version(spark: SparkSession, root: str, changed: DataFrame, keys: Sequence[str],
                   version: int) -> None:
    """Write ``version``: the one before it, with ``changed`` in place of its
    rows of equal keys. Null is a key like any other.

    Repeating the latest version gives the same table, as it starts again from
    the version before.
    """
    previous = current_version(spark, root, below=version)
    if previous is not None:
        changed = saved(changed, "changed-rows")
        rows = spark.read.parquet(_folder(root, previous))
        same = reduce(and_, [rows[k].eqNullSafe(changed[k]) for k in keys])
        changed = rows.join(changed, same, "left_anti").unionByName(changed)
    _write(spark, root, changed, version, None, "append")
