"""Top-k with a rank column.

``orderBy().limit(k)`` plans as a single ``TakeOrderedAndProject``: each
partition keeps its own k best rows and only those k-per-partition reach the
final merge. The rank is then numbered over the k survivors alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be a total order), ranked 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, k: int, group_cols: list[str], order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark plans a group limit before the shuffle."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
