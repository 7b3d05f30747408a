"""Ingest jobs: season files to one typed, complete match table.

The season files arrive as lines (see :mod:`matchcast.sources.season_files`).
Ingest keeps files whose path ends exactly in '.csv', reads each under its own
header, stacks them on the columns every file has, renames the over/under
columns, casts the listed int and double columns (the handicap size with its
quarters on request), drops the date and every row with a null or NaN, and
writes unpartitioned Parquet that never overwrites. Lines that ingest drops can be set aside with the names of the
columns that made them incomplete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast import session
from matchcast.operators import clean
from matchcast.operators.union import stack_season_lines
from matchcast.sources import parquet, tables
from matchcast.sources import season_files as SF

KEYS = ["file_path", "line_no"]

# Raw layout of a season file after stacking: the date, then the cleaned
# columns with the over/under columns under their raw names.
_RAW_NAMES = {new: old for old, new in S.OVER_UNDER_RENAMES.items()}
RAW_ORDER = [S.DATE] + [_RAW_NAMES.get(n, n) for n in S.CLEAN_COLUMNS]


def stacked_text(lines: DataFrame, suffix: str = SF.SEASON_SUFFIX) -> DataFrame:
    """file_path, line_no and the shared columns as text, over/under renamed."""
    return clean.rename_over_under(stack_season_lines(lines, RAW_ORDER, suffix))


def typed_rows(lines: DataFrame, suffix: str = SF.SEASON_SUFFIX, quarter_handicap: bool = False) -> DataFrame:
    """file_path, line_no, then ints, doubles and text columns; nothing dropped.

    With ``quarter_handicap`` the handicap size is a double, in its usual place.
    """
    ints, doubles = clean.numeric_columns(quarter_handicap)
    typed = clean.cast_columns(stacked_text(lines, suffix), ints, doubles, passthrough=KEYS)
    if not quarter_handicap:
        return typed
    first = KEYS + S.INT_COLUMNS + S.DOUBLE_COLUMNS
    return typed.select(*[S.c(n) for n in first + [n for n in typed.columns if n not in first]])


def value_columns(df: DataFrame) -> list[str]:
    return [n for n in df.columns if n not in KEYS]


def clean_rows(lines: DataFrame, suffix: str = SF.SEASON_SUFFIX, quarter_handicap: bool = False) -> DataFrame:
    """The cleaned match table: complete typed rows, ints, doubles, then text."""
    typed = typed_rows(lines, suffix, quarter_handicap)
    cols = value_columns(typed)
    return clean.drop_incomplete(clean.evaluate_once(typed.select(*[S.c(n) for n in cols])), cols,
                                 clean.numeric_columns(quarter_handicap)[1])


def quarantined_rows(lines: DataFrame, suffix: str = SF.SEASON_SUFFIX) -> DataFrame:
    """Data lines that ingest drops: file_path, line_no, bad_columns."""
    typed = typed_rows(lines, suffix)
    bad = clean.bad_columns(value_columns(typed))
    flagged = clean.evaluate_once(typed.select(*KEYS, bad.alias("bad_columns")))
    return flagged.where(F.size("bad_columns") > 0)


def ingest(lines: DataFrame, path: str, quarantine_path: str | None = None,
           suffix: str = SF.SEASON_SUFFIX, quarter_handicap: bool = False) -> DataFrame:
    """Write the cleaned table to ``path`` (failing if it exists) and, if
    asked, the dropped lines beside it; returns the table read back.

    With a quarantine, the season lines are parsed and typed once: the typed
    rows are kept (memory, then disk) for the two writes and released after.
    """
    if not quarantine_path:
        parquet.write_new(clean_rows(lines, suffix, quarter_handicap), path)
        return lines.sparkSession.read.parquet(path)
    parquet.require_absent(lines.sparkSession, quarantine_path)
    typed = typed_rows(lines, suffix, quarter_handicap)
    cols = value_columns(typed)
    bad = clean.bad_columns(cols, clean.numeric_columns(quarter_handicap)[1])
    flagged = typed.withColumn("bad_columns", bad).persist()
    try:
        complete = flagged.where(F.size("bad_columns") == 0).select(*[S.c(n) for n in cols])
        parquet.write_new(complete, path)
        parquet.write_new(flagged.where(F.size("bad_columns") > 0).select(*KEYS, "bad_columns"), quarantine_path)
    finally:
        flagged.unpersist()
    return lines.sparkSession.read.parquet(path)


def quarantine_path_for(path: str) -> str:
    """Where the lines dropped while building the table at ``path`` are kept."""
    return path.rstrip("/") + "_quarantine"


def season_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.season_lines(spark, folder)


def list_season_files(spark: SparkSession, folder: str) -> DataFrame:
    return SF.list_season_files(season_lines(spark, folder))


def season_header_variants(spark: SparkSession, folder: str) -> DataFrame:
    return SF.header_variants(season_lines(spark, folder))


def scan_season_cells(spark: SparkSession, folder: str) -> DataFrame:
    return SF.scan_cells(season_lines(spark, folder))


def union_common_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the listed season files, read under its own header,
    on the columns all files share, as text under the raw names."""
    text = stack_season_lines(season_lines(spark, folder), RAW_ORDER)
    return text.select(*[S.c(n) for n in value_columns(text)])


def rename_over_under_columns(spark: SparkSession, folder: str) -> DataFrame:
    text = stacked_text(season_lines(spark, folder))
    return text.select(*[S.c(n) for n in value_columns(text)])


def cast_match_columns(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_rows(season_lines(spark, folder))
    return typed.select(*[S.c(n) for n in value_columns(typed)])


def unparseable_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.unparseable_counts(stacked_text(season_lines(spark, folder)))


def rows_dropped_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed file: parsed data rows, rows kept by ingest and the difference."""
    lines = season_lines(spark, folder)
    typed = typed_rows(lines)
    cols = value_columns(typed)
    dbl = set(S.DOUBLE_COLUMNS)
    dropped = F.lit(False)
    for n in cols:
        dropped = dropped | clean.incomplete(n, dbl)
    per_file = typed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count(F.when(~dropped, 1)).alias("kept_rows"),
    )
    files = SF.list_season_files(lines).select(F.col("path").alias("file_path"))
    out = files.join(per_file, on="file_path", how="left")
    data_rows = F.coalesce(F.col("data_rows"), F.lit(0))
    kept = F.coalesce(F.col("kept_rows"), F.lit(0))
    return out.select("file_path", data_rows.alias("data_rows"), kept.alias("kept_rows"),
                      (data_rows - kept).alias("dropped_rows"))


def ingest_season_files(spark: SparkSession, folder: str, path: str | None = None,
                        quarter_handicap: bool = False) -> DataFrame:
    """Build the match table from the season lines and write it to ``path``
    (a new folder by default); returns the written table."""
    out = path or session.fresh_dir(spark, "match_table")
    return ingest(season_lines(spark, folder), out, quarter_handicap=quarter_handicap)


def write_match_parquet(spark: SparkSession, folder: str, path: str | None = None,
                        quarter_handicap: bool = False) -> DataFrame:
    """Write the cleaned rows as Parquet that refuses to overwrite; returns
    them read back from the path."""
    out = path or session.fresh_dir(spark, "match_parquet")
    parquet.write_new(clean_rows(season_lines(spark, folder), quarter_handicap=quarter_handicap), out)
    return spark.read.parquet(out)


def materialize_match_table(spark: SparkSession, folder: str, path: str | None = None,
                            quarter_handicap: bool = False) -> DataFrame:
    """The match table at ``path``, built from the season lines only when the
    path is absent. The default path is one per application and data folder."""
    out = path or session.folder_dir(spark, "materialized", folder)
    return parquet.materialize_if_absent(spark, out, lambda: clean_rows(
        season_lines(spark, folder), quarter_handicap=quarter_handicap))


def quarantine_incomplete_lines(spark: SparkSession, folder: str, path: str | None = None,
                                quarter_handicap: bool = False) -> DataFrame:
    """Ingest, keeping the dropped lines beside the clean table; returns the
    quarantined lines read back."""
    out = path or session.fresh_dir(spark, "match_table")
    ingest(season_lines(spark, folder), out, quarantine_path_for(out), quarter_handicap=quarter_handicap)
    return spark.read.parquet(quarantine_path_for(out))


def duplicate_season_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of listed season files whose exact text occurs in more than
    one listed file (backup copies, re-issued seasons): file_path, line_no and
    copies, the number of files holding that text.

    Counting distinct (text, file) pairs first keeps a very common line, such
    as a row of empty fields, to one row per file before the per-text count;
    the join back lets adaptive execution split such a text if it is hot.
    """
    lines = SF.listed_lines(season_lines(spark, folder)).where(
        (F.col("line_no") > 1) & (F.col("line") != "")).select("file_path", "line_no", "line")
    per_text = (lines.select("line", "file_path").distinct()
                .groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    return lines.join(per_text, on="line", how="inner").select("file_path", "line_no", "copies")
