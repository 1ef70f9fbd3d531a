"""Vectors as integers: each component x becomes floor(256 * x)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def finite_vectors(df: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """(id, vector, others) of the rows whose vector, all components and id are usable.

    A null vector or one with null, NaN or infinite components has no integer form.
    """
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (df.where(F.col(id_col).isNotNull() & ~broken)
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                    *others))


def integers(vectors: pd.Series) -> np.ndarray:
    """One row of integers per vector; all have one length."""
    return np.floor(SCALE * np.stack(vectors.to_list()).astype(np.float64)).astype(np.int64)
