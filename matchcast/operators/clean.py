"""Row-level cleaning of the match table: complete rows and renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.functions.cast import text_to_double, text_to_int
from matchcast.schema import c


def complete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no null in the 54 model columns and no NaN in the doubles.

    Other columns (date, kick-off time, referee) may be null. Repeats stay.
    """
    return df.where(S.complete_row())


def rename_over_under(df: DataFrame) -> DataFrame:
    """Rename ``BbMx>2.5`` style columns to sign-free names; absent ones are ignored."""
    columns = df.columns
    present = {old: new for old, new in S.OVER_UNDER_RENAMES.items() if old in columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(df: DataFrame, ints: list[str] = S.INT_COLUMNS, doubles: list[str] = S.DOUBLE_COLUMNS,
                 drop: list[str] = (S.DATE,), passthrough: list[str] = ()) -> DataFrame:
    """Type text columns: listed ints and doubles cast by the numeric-text rule,
    every other column kept as text, ``drop`` removed.

    Output order: ``passthrough`` columns, ints, doubles, then the remaining
    text columns in input order. A listed column that is absent is an error.
    """
    columns = df.columns
    missing = [n for n in list(ints) + list(doubles) if n not in columns]
    if missing:
        raise ValueError(f"columns to cast are missing: {missing}")
    typed = set(ints) | set(doubles) | set(drop) | set(passthrough)
    rest = [n for n in columns if n not in typed]
    return df.select(
        *[c(n) for n in passthrough],
        *[text_to_int(c(n)).alias(n) for n in ints],
        *[text_to_double(c(n)).alias(n) for n in doubles],
        *[c(n).cast("string").alias(n) for n in rest],
    )


def numeric_columns(quarter_handicap: bool = False) -> tuple[list[str], list[str]]:
    """The int and the double columns of the match table.

    The Asian handicap size comes in quarters. By default it is cut to an
    int; with ``quarter_handicap`` it is a double and keeps them.
    """
    if not quarter_handicap:
        return S.INT_COLUMNS, S.DOUBLE_COLUMNS
    return [n for n in S.INT_COLUMNS if n != S.HANDICAP], [*S.DOUBLE_COLUMNS, S.HANDICAP]


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute each row's columns once before filtering on them.

    Catalyst pushes a filter below the projection that computes its columns
    and copies the expressions into it, so the 49 casts of a season row would
    run twice and the fused code would outgrow the JVM's method size limit.
    Passing the row through a single-row generator (``inline``) is a boundary
    filters are not pushed across. Use it only on computed columns: on a
    plain table it would stop filters from reaching the scan.
    """
    return df.select(F.inline(F.array(F.struct(*[c(n) for n in df.columns]))))


def incomplete(name: str, doubles: set[str]) -> Column:
    """True when the column is null, or NaN for a double column."""
    cond = c(name).isNull()
    return cond | F.isnan(c(name)) if name in doubles else cond


def drop_incomplete(df: DataFrame, columns: list[str], doubles: list[str] = S.DOUBLE_COLUMNS) -> DataFrame:
    """Drop rows with a null (or NaN, for doubles) in any listed column."""
    dbl = set(doubles)
    cond = F.lit(False)
    for n in columns:
        cond = cond | incomplete(n, dbl)
    return df.where(~cond)


def bad_columns(columns: list[str], doubles: list[str] = S.DOUBLE_COLUMNS) -> Column:
    """Names of the listed columns that are null (or NaN), in list order."""
    dbl = set(doubles)
    flagged = F.array(*[F.when(incomplete(n, dbl), F.lit(n)) for n in columns])
    return F.filter(flagged, lambda x: x.isNotNull())


def unparseable_counts(text: DataFrame, ints: list[str] = S.INT_COLUMNS,
                       doubles: list[str] = S.DOUBLE_COLUMNS) -> DataFrame:
    """Per numeric column: ``bad`` = non-blank cells that cast to null,
    ``nan`` = cells that give NaN. One aggregation over the text rows."""
    aggs = []
    for n in list(ints) + list(doubles):
        cast = text_to_int(c(n)) if n in ints else text_to_double(c(n))
        filled = c(n).isNotNull() & (F.trim(c(n)) != "")
        aggs.append(F.count(F.when(filled & cast.isNull(), 1)).alias(f"bad_{n}"))
        aggs.append((F.count(F.when(F.isnan(cast), 1)) if n in doubles else F.lit(0).cast("bigint")).alias(f"nan_{n}"))
    wide = text.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"bad_{n}").alias("bad"), F.col(f"nan_{n}").alias("nan"))
        for n in list(ints) + list(doubles)])).alias("r")
    return wide.select(rows).select("r.column_name", "r.bad", "r.nan")
