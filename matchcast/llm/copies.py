"""Collapse exact copies before rows are compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_first_copy(rows: DataFrame, id_column: str) -> DataFrame:
    """Add ``first`` and ``n_copies``: the smallest id, and the number, of rows that agree in same1 and same2.

    The keys of the aggregated side are negated, so that the join deals both
    sides anew and adaptive execution can split a large group of copies.
    """
    groups = rows.groupBy("same1", "same2").agg(F.min(id_column).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    groups = groups.select((-F.col("same1")).alias("not1"), (-F.col("same2")).alias("not2"), "first", "n_copies")
    return rows.join(groups, (-F.col("same1") == F.col("not1")) & (-F.col("same2") == F.col("not2"))).drop(
        "same1", "same2", "not1", "not2")
