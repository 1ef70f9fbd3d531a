"""Writers for clean tables and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    A rerun after a stop rewrites the whole table, so a half-written folder
    never survives a successful run.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _publish(spark: SparkSession, staged: str, path: str) -> None:
    """Move the one file written in ``staged`` to ``path`` in a single step."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder, target = hadoop.Path(staged), hadoop.Path(path)
    files = folder.getFileSystem(conf)
    part = next(f.getPath() for f in files.listStatus(folder)
                if f.getPath().getName().startswith("part-"))
    modes = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    modes[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), conf).rename(part, target, modes)
    files.delete(folder, True)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a report as one CSV file with a header row, in the order of ``df``.

    The file is written beside ``path`` and then takes the place of an earlier
    one, so readers always find a whole report and a stopped run changes nothing.
    """
    staged = f"{path}.{uuid.uuid4().hex[:12]}"
    (df.coalesce(1).write
        .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(staged))
    _publish(df.sparkSession, staged, path)


def write_document(spark: SparkSession, text: str, path: str) -> None:
    """Write ``text`` as one file at ``path``, replacing an earlier one like a report."""
    staged = f"{path}.{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(staged)
    _publish(spark, staged, path)
