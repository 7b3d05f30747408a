"""Keep a match table and its pair profiles up to date as season files arrive and are issued again.

The match table holds every match once, as its latest issue reports it. A run
parses only files that no earlier run has taken in, writes only the seasons in
which something changed, and switches to the new version at its end (see
:mod:`matchcast.sources.parted`). It also keeps the matches that changed, with
their values before and after, from which the pair profiles are updated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast import session
from matchcast.operators import clean
from matchcast.operators.union import stack_on_columns
from matchcast.plans.ingest import RAW_ORDER
from matchcast.plans.seasons import match_date, season_start
from matchcast.sources import season_files as SF
from matchcast.sources import tables
from matchcast.sources.parted import PartedTable

MATCH = ["Div", S.DATE, *S.PAIR]
VALUES = [n for n in S.CLEAN_COLUMNS if n not in MATCH]
#: What decides between two reports of a match: the later issue, then the greater path and line.
ISSUE = ["modified_at", "file_path", "line_no"]
FILES, CHANGES, SEASON = "files", "changes", "season"
#: Files in which a season's matches are written, at most.
SEASON_FILES = 8


def dated_rows(lines: DataFrame, suffix: str = SF.SEASON_SUFFIX, quarter_handicap: bool = False) -> DataFrame:
    """Complete rows of season files with the match's date and the issue that reports it."""
    ints, doubles = clean.numeric_columns(quarter_handicap)
    text = clean.rename_over_under(stack_on_columns(lines, RAW_ORDER, suffix))
    typed = clean.cast_columns(text.withColumn("played", match_date(S.c(S.DATE))), ints, doubles,
                               passthrough=[*ISSUE, "played"])
    rows = clean.evaluate_once(typed.withColumn("played", S.c("played").cast("date")).withColumnRenamed("played", S.DATE))
    return clean.drop_incomplete(rows, [S.DATE, *S.CLEAN_COLUMNS], doubles)


def refresh_matches(lines: DataFrame, path: str, suffix: str = SF.SEASON_SUFFIX, quarter_handicap: bool = False) -> int:
    """Bring the match table at ``path`` up to date with season files; returns its version.

    The first run builds the table. Files that an earlier run took in with
    the same modification time aren't read again, and without other files
    nothing is written. Of all reports of a match the latest issue counts
    (ties: the greatest path, then line), whatever the order in which the
    files come; a match that a later issue leaves out stays as it was.
    """
    spark = lines.sparkSession
    table = PartedTable(spark, path)
    version, parts = table.latest()
    files = SF.listed_lines(lines, suffix).where("line_no = 1").select("file_path", "modified_at").distinct()
    known = table.read([parts[FILES]]) if parts else None
    session.checkpoint_root(spark)
    arrived = (files if known is None else files.join(known, ["file_path", "modified_at"], "left_anti")).checkpoint()
    if arrived.isEmpty():
        return version
    folder = table.new_folder()
    new_lines = lines if known is None else lines.join(arrived, ["file_path", "modified_at"], "left_semi")
    latest = _latest_reports(dated_rows(new_lines, suffix, quarter_handicap))
    (arrived if known is None else known.unionByName(arrived)).write.parquet(table.where(f"{folder}/{FILES}"))
    parts = parts | {FILES: f"{folder}/{FILES}"}
    seasons = {name: place for name, place in parts.items() if name.startswith(SEASON)}
    if not seasons:
        return table.commit(parts | _first_matches(table, latest, folder), version)
    latest.write.parquet(table.where(f"{folder}/reports"))
    reports = spark.read.parquet(table.where(f"{folder}/reports"))

    touched = {f"{SEASON}={r[0]}" for r in reports.select(SEASON).distinct().collect()}
    before = table.read([seasons[name] for name in sorted(touched & set(seasons))])
    if before is None:
        before = reports.where("false").drop(SEASON)
    if before.schema[S.HANDICAP].dataType != reports.schema[S.HANDICAP].dataType:
        raise ValueError(f"{path} keeps {S.HANDICAP} as {before.schema[S.HANDICAP].dataType.simpleString()}")
    winners = _winners(reports, before)
    winners.write.parquet(table.where(f"{folder}/winners"))
    winners = spark.read.parquet(table.where(f"{folder}/winners"))
    winners.where(_differs()).drop(*ISSUE).write.parquet(table.where(f"{folder}/{CHANGES}"))

    rewritten = {f"{SEASON}={r[0]}" for r in winners.select(SEASON).distinct().collect()}
    kept = table.read([seasons[name] for name in sorted(rewritten & set(seasons))])
    rows = winners.drop("earlier", SEASON)
    _latest_reports(rows if kept is None else rows.unionByName(kept)).write.partitionBy(SEASON).parquet(table.where(f"{folder}/matches"))
    return table.commit(
        parts | {name: f"{folder}/matches/{name}" for name in rewritten} | {CHANGES: f"{folder}/{CHANGES}"}, version)


def _first_matches(table: PartedTable, latest: DataFrame, folder: str) -> dict[str, str]:
    """Write the table's first matches and return their parts. All are new, so they are the changes as well."""
    place = f"{folder}/matches"
    latest.write.partitionBy(SEASON).parquet(table.where(place))
    written = table.spark.read.schema(latest.schema).parquet(table.where(place)).select(SEASON).distinct().collect()
    if not written:  # no complete row: an empty file keeps the columns
        place = f"{folder}/{CHANGES}"
        table.spark.createDataFrame([], latest.schema).write.parquet(table.where(place))
    return {f"{SEASON}={r[0]}": f"{place}/{SEASON}={r[0]}" for r in written} | {CHANGES: place}


def read_changes(table: PartedTable, places: list[str]) -> DataFrame:
    """Matches that versions of the table added or changed, with their values before as ``earlier`` (null if new)."""
    found = []
    for place in places:
        rows = table.read([place])
        if "earlier" not in rows.columns:
            rows = rows.withColumn("earlier", F.lit(None).cast(rows.select(*[S.c(n) for n in VALUES]).schema))
        found.append(rows.select(*MATCH, *[S.c(n) for n in VALUES], "earlier"))
    return reduce(DataFrame.unionByName, found)


def _latest_reports(rows: DataFrame) -> DataFrame:
    """One row per match with its season: the report of its latest issue.

    Matches are dealt out by season and part of a season, so that they can be
    written by season as they are, in few files.
    """
    issue = F.struct(*ISSUE)
    dealt = rows.withColumn(SEASON, season_start()).withColumn("part", F.pmod(F.xxhash64(*MATCH), F.lit(SEASON_FILES)))
    best = dealt.repartition(SEASON, "part").groupBy(SEASON, "part", *MATCH).agg(
        F.max_by(F.struct(*[S.c(n) for n in [*ISSUE, *VALUES]]), issue).alias("of"))
    return best.select(*MATCH, "of.*", SEASON)


def _winners(reports: DataFrame, before: DataFrame) -> DataFrame:
    """Reports of a later issue than the table's, or of new matches, with the table's values as ``earlier``."""
    old = before.select(*MATCH, F.struct(*ISSUE).alias("old_issue"), F.struct(*[S.c(n) for n in VALUES]).alias("earlier"))
    return reports.join(old, MATCH, "left").where(
        F.col("old_issue").isNull() | (F.struct(*ISSUE) > F.col("old_issue"))).drop("old_issue")


def _differs() -> Column:
    """Whether a match is new or has a value that it did not have before."""
    return F.col("earlier").isNull() | ~F.struct(*[S.c(n) for n in VALUES]).eqNullSafe(F.col("earlier"))


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """The match table at ``path`` in its newest version: Date, then the columns of the cleaned table."""
    table = PartedTable(spark, path)
    _, parts = table.latest()
    if not parts:
        raise FileNotFoundError(f"no match table at {path}")
    rows = table.read([place for name, place in sorted(parts.items()) if name.startswith(SEASON)])
    if rows is None:  # files without any complete row
        rows = table.read([parts[CHANGES]])
    return rows.select(*[S.c(n) for n in [S.DATE, *S.CLEAN_COLUMNS]])


def refresh_match_table(spark: SparkSession, folder: str, path: str | None = None, quarter_handicap: bool = False) -> DataFrame:
    """Each match once, as last reported: takes in the season files, then those issued later.

    The table is kept at ``path`` (a new one by default); a second run with
    the same path reads only files that have changed or are new.
    """
    path = path or session.fresh_dir(spark, "matches")
    refresh_matches(tables.season_lines(spark, folder), path, quarter_handicap=quarter_handicap)
    refresh_matches(tables.reissued_lines(spark, folder), path, quarter_handicap=quarter_handicap)
    return read_matches(spark, path)
