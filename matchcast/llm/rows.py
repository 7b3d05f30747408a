"""Carry whole input rows through an operator without name clashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.session import fresh_dir

ROW = "row"


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """The whole input row as one struct column, beside the operator's own columns.

    Whatever the input's columns are called, they cannot clash with the
    operator's, and ``unpacked`` gives them back unchanged.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias(ROW),
                       *[column.alias(name) for name, column in keys.items()])


def unpacked(frame: DataFrame, **replaced: Column) -> DataFrame:
    """The carried rows with their own columns, some given new values."""
    names = frame.schema[ROW].dataType.fieldNames()
    return frame.select(*[replaced.get(c, F.col(ROW).getField(c)).alias(c) for c in names])


def plain_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row.

    Catalyst copies a column's expression to wherever it is used, even into a
    lambda, where it would run again for each element. A lambda's own variable
    is not copied.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def settled(frame: DataFrame) -> DataFrame:
    """Compute the rows once, as a table in the session's shared folder that goes when the session's JVM ends.

    Later plans start from the table and its true size. A checkpoint would
    keep the optimizer's estimates, which multiply with every join of a loop.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, "settled")
    frame.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.schema(frame.schema).parquet(path)
