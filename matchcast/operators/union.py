"""Stacking season tables on the columns they all share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.schema import c
from matchcast.sources import season_files as SF


def union_common_columns(tables: list[DataFrame]) -> DataFrame:
    """UNION ALL of the inputs on the columns every input has.

    Names match case-sensitively, column order follows the first input and
    repeats stay. One input passes through; no input, or no shared column,
    is an error.
    """
    if not tables:
        raise ValueError("no table to stack")
    shared = set(tables[0].columns)
    for t in tables[1:]:
        shared &= set(t.columns)
    cols = [n for n in tables[0].columns if n in shared]
    if not cols:
        raise ValueError("the tables share no column")
    projected = [t.select(*[c(n) for n in cols]) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), projected)


def order_columns(names: list[tuple[str, int]], preferred: list[str]) -> list[str]:
    """Names in ``preferred`` order first, the rest by their first-file position."""
    rank = {n: i for i, n in enumerate(preferred)}
    return [n for n, _ in sorted(names, key=lambda x: (rank.get(x[0], len(rank)), x[1], x[0]))]


def stack_season_lines(lines: DataFrame, preferred: list[str] | None = None,
                       suffix: str = SF.SEASON_SUFFIX) -> DataFrame:
    """Every data line of the listed season files, read under its own file's
    header, on the columns all files share, as text.

    Columns: file_path, line_no, then the shared columns (``preferred`` order
    first). Each line is joined to a small per-file table of column positions;
    Spark broadcasts that table when its runtime size allows and otherwise
    sort-merge joins on file_path, splitting a skewed file if needed.
    """
    heads = SF.checkpointed_headers(lines, suffix)
    files, width, stats = SF.header_summary(heads)
    if files == 0:
        raise ValueError("no season file to read")
    shared = [(n, pos) for n, f, pos in stats if f == files]
    if not shared:
        raise ValueError("the season files share no column")
    cols = order_columns(shared, preferred or [])
    positions = heads.select("file_path", F.array(*[
        F.array_position(F.col("names"), F.lit(n)).cast("int") for n in cols]).alias("pos"))
    data = SF.data_lines(lines, positions, width, suffix)
    values = [F.element_at(F.col("fields"), F.col("pos")[i]).alias(n) for i, n in enumerate(cols)]
    return data.select("file_path", "line_no", *values)


def stack_on_columns(lines: DataFrame, columns: list[str], suffix: str = SF.SEASON_SUFFIX) -> DataFrame:
    """Every data line of the listed season files on the given columns, as text.

    Columns: file_path, modified_at, line_no, then ``columns``, null where a
    line's file has none of that name. Unlike :func:`stack_season_lines`, what a file
    gives doesn't depend on the files beside it, so files can come in turns.
    """
    heads = SF.checkpointed_headers(lines, suffix)
    width = heads.agg(F.max("width")).first()[0] or 1
    positions = heads.select("file_path", F.array(*[
        F.array_position(F.col("names"), F.lit(n)).cast("int") for n in columns]).alias("pos"))
    data = SF.data_lines(lines, positions, width, suffix)
    values = [F.get(F.col("fields"), F.col("pos")[i] - 1).alias(n) for i, n in enumerate(columns)]
    return data.select("file_path", "modified_at", "line_no", *values)
