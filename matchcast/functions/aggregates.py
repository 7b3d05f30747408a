"""Aggregate expressions shared by the profile jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType

from matchcast.schema import c


def most_frequent(name: str) -> Column:
    """Most frequent non-null value; ties go to the smallest value.

    Strings compare by code point. Spark keeps a count per distinct value per
    group and merges partial counts map-side, so a very large group costs one
    small map per task rather than its rows.
    """
    return F.mode(c(name), True).alias(name)


def mean(name: str) -> Column:
    return F.avg(c(name)).alias(name)


def representative(name: str, dtype: DataType) -> Column:
    """Summary of one column for a profile: the mode of int and string
    columns, the mean of anything else."""
    if isinstance(dtype, (IntegerType, StringType)):
        return most_frequent(name)
    return mean(name)


def top_with_count(value: Column, count: Column) -> Column:
    """Of the rows of a (key, value, count) table, the value with the highest
    count, ties to the smallest value, as a struct ``(value, n)``."""
    return F.min_by(F.struct(value.alias("value"), count.alias("n")), F.struct(-count, value))
