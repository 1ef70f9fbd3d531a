"""Raw input tables: declared schemas and readers.

Readers never infer types. A path ending in ``.csv`` is read as CSV with a
header row and the declared schema; anything else as Parquet with the
declared schema, so a file with a missing column yields nulls and a file with
a changed type fails at read time instead of deep inside a report.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "decimal(12,2)": T.DecimalType(12, 2),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` text."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


MERCHANTS_SCHEMA = _schema(
    "merchant_id string, merchant_group_id bigint, merchant_name string, "
    "category string, city_id int, state_id int, numerical_1 double, "
    "numerical_2 double, avg_sales_lag3 double, avg_purchases_lag3 double, "
    "active_months_lag12 int, most_recent_sales_range string")

_TRANSACTIONS_DDL = (
    "card_id string, authorized_flag string, merchant_id string, city_id int, "
    "state_id int, category string, merchant_category_id int, subsector_id int, "
    "installments int, month_lag int, purchase_date string, "
    "purchase_amount decimal(12,2)")
TRANSACTIONS_SCHEMA = _schema(_TRANSACTIONS_DDL)

NEW_TRANSACTIONS_SCHEMA = _schema(
    _TRANSACTIONS_DDL + ", batch_id string, ingested_at timestamp_ntz")

MERCHANT_UPDATES_SCHEMA = _schema(
    "change_seq bigint, merchant_id string, op string, merchant_name string, "
    "category string, city_id int, state_id int, updated_at timestamp_ntz")

DATA_DICTIONARY_SCHEMA = _schema(
    "table_name string, column_name string, data_type string, description string")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-Parquet-per-table inputs."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet or CSV table, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if path.lower().endswith(".csv"):
        # Keep stray spaces: cleaning decides what to strip.
        return reader.options(header=True, ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(path)
    return reader.parquet(path)


def read_merchants(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MERCHANTS_SCHEMA)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TRANSACTIONS_SCHEMA)


def read_new_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, NEW_TRANSACTIONS_SCHEMA)


def read_merchant_updates(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MERCHANT_UPDATES_SCHEMA)


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, DATA_DICTIONARY_SCHEMA)
