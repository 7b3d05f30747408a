"""Season files as lines: discovery, headers and cell parsing.

Ingest works on a table of lines (``file_path``, ``modified_at``, ``line_no``,
``line``), one row per physical line, line 1 being the header. The lines come
either from a landing folder read by :func:`read_season_folder` or from a lines
table kept by a file feed. Each file is parsed under its own header with
Spark's CSV parser (``from_csv``): '"' quoting, short rows padded with nulls,
extra fields dropped, empty cells null, empty lines skipped.

No step collects rows: only the header width and the column names shared by
all files (both bounded by the header length) reach the driver, because they
fix the output schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEASON_SUFFIX = ".csv"
LINE_COLUMNS = ["file_path", "modified_at", "line_no", "line"]


def _whole_files_to_lines(files: DataFrame) -> DataFrame:
    """Rows of whole files (``value`` plus the file metadata) to numbered lines."""
    raw_path = F.col("_metadata.file_path")
    # File paths arrive URI-encoded (a space as %20); '+' is kept literal.
    path = F.url_decode(F.regexp_replace(raw_path, r"\+", "%2B"))
    lines = F.posexplode(F.split(F.col("value"), "\n")).alias("idx", "text")
    out = files.select(path.alias("file_path"),
                       F.col("_metadata.file_modification_time").alias("modified_at"), lines)
    text = F.regexp_replace(F.col("text"), "\r$", "")
    return out.select("file_path", "modified_at", (F.col("idx") + 1).cast("int").alias("line_no"),
                      text.alias("line"))


def read_season_folder(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Lines of every file under ``root`` whose name matches ``glob``.

    Each file is read whole (season files hold a few hundred lines) and split
    into numbered lines, so a file's header always travels with its rows.
    Names starting with '_' or '.' are hidden, as everywhere in Spark.
    """
    files = (spark.read.format("text").option("wholetext", True)
             .option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root))
    return _whole_files_to_lines(files)


def stream_season_folder(spark: SparkSession, landing: str, glob: str = "*.csv",
                         files_per_batch: int | None = None) -> DataFrame:
    """Lines of season files as they land in ``landing``, oldest first.

    Like :func:`read_season_folder`, each file is read whole, so every
    micro-batch holds complete files with their headers.
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", glob))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _whole_files_to_lines(reader.load(landing))


def listed_lines(lines: DataFrame, suffix: str = SEASON_SUFFIX) -> DataFrame:
    """Lines of the files an ingest reads: paths ending exactly in ``suffix``."""
    return lines.where(F.col("file_path").endswith(suffix))


def header_lines(lines: DataFrame, suffix: str = SEASON_SUFFIX) -> DataFrame:
    """One row per listed file: file_path and its header text (line 1)."""
    return (listed_lines(lines, suffix).where(F.col("line_no") == 1)
            .select("file_path", F.col("line").alias("header")).distinct())


def list_season_files(lines: DataFrame, suffix: str = SEASON_SUFFIX) -> DataFrame:
    return header_lines(lines, suffix).select(F.col("file_path").alias("path"))


def header_variants(lines: DataFrame, suffix: str = SEASON_SUFFIX) -> DataFrame:
    """One row per distinct header text: files having it and its field count."""
    heads = header_lines(lines, suffix)
    return heads.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.first(F.size(F.split(F.col("header"), ",", -1))).cast("int").alias("columns"),
    )


def field_count(line: Column) -> Column:
    """Fields in a CSV line: commas outside '"' quotes, plus one."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))


def with_csv_fields(df: DataFrame, line: str, width: int, out: str = "fields") -> DataFrame:
    """Add ``out``: the first ``width`` cells of column ``line`` as
    ``array<string>`` (nulls past the line's end).

    The line is parsed once, in its own projection; the cells are then read
    from that struct, so the parser never appears once per cell in the plan.
    """
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    parsed = "__parsed"
    step = df.withColumn(parsed, F.from_csv(F.col(line), schema, {"mode": "PERMISSIVE", "escape": '"'}))
    cells = F.array(*[F.col(parsed)[f"_c{i}"] for i in range(width)])
    return step.withColumn(out, cells).drop(parsed)


def safe_names(fields: Column) -> Column:
    """Column names from header cells, as Spark's CSV reader makes them: a
    blank cell becomes ``_c<index>``; names repeated (ignoring case) get their
    index appended."""
    return F.transform(fields, lambda x, i: (
        F.when(x.isNull() | (x == ""), F.concat(F.lit("_c"), i.cast("string")))
         .when(F.size(F.filter(fields, lambda y: F.lower(y) == F.lower(x))) > 1, F.concat(x, i.cast("string")))
         .otherwise(x)))


def header_width(lines: DataFrame, suffix: str = SEASON_SUFFIX) -> int:
    """Upper bound on the cells of any listed header: one small aggregate over
    header lines (a comma inside quotes only raises the bound)."""
    heads = listed_lines(lines, suffix).where(F.col("line_no") == 1)
    width = heads.agg(F.max(F.size(F.split(F.col("line"), ",", -1)))).first()[0]
    return int(width or 1)


def headers_to_names(heads: DataFrame, width: int) -> DataFrame:
    """From (file_path, header) rows: file_path, the file's column names and
    its field count, parsing headers with at most ``width`` cells.

    Headers are parsed before a per-file aggregation, which materializes the
    cells; the name rules then read them as a plain column instead of
    re-parsing the header for every cell they look at.
    """
    counted = heads.select("file_path", "header", field_count(F.col("header")).alias("width"))
    parsed = with_csv_fields(counted, "header", width, "cells")
    per_file = parsed.groupBy("file_path", "header").agg(
        F.first("cells").alias("cells"), F.first("width").alias("width"))
    trimmed = per_file.select("file_path", "width",
                              F.slice("cells", 1, F.least(F.col("width"), F.lit(width))).alias("cells"))
    return trimmed.select("file_path", safe_names(F.col("cells")).alias("names"), "width")


def parsed_headers(lines: DataFrame, suffix: str = SEASON_SUFFIX, width: int | None = None) -> DataFrame:
    """One row per listed file: file_path, its column names and field count."""
    return headers_to_names(header_lines(lines, suffix), width or header_width(lines, suffix))


def checkpointed_headers(lines: DataFrame, suffix: str = SEASON_SUFFIX) -> DataFrame:
    """:func:`parsed_headers` from one read of the lines: the header rows (one
    per file) are saved in the session's shared checkpoint folder, the widest
    header is read off that small table, and the names are parsed from it. Header
    discovery and the join to the data lines then never read the lines again.
    """
    from matchcast.session import checkpoint_root

    checkpoint_root(lines.sparkSession)
    heads = header_lines(lines, suffix).checkpoint()
    width = heads.agg(F.max(field_count(F.col("header")))).first()[0]
    return headers_to_names(heads, int(width or 1))


def header_summary(heads: DataFrame) -> tuple[int, int, list[tuple[str, int, int]]]:
    """Number of files, widest header, and per column name the files having it
    and its position in the first file (by path) that has it.

    One job; its result is bounded by the number of distinct column names.
    """
    cells = heads.select("file_path", F.posexplode("names").alias("pos", "name"))
    per_name = cells.groupBy("name").agg(
        F.count(F.lit(1)).alias("files"),
        F.min_by("pos", "file_path").alias("first_pos"),
    ).select("name", "files", "first_pos", F.lit(0).alias("width"))
    totals = heads.agg(F.count(F.lit(1)).alias("files"), F.max("width").alias("width")).select(
        F.lit(None).cast("string").alias("name"), "files", F.lit(0).alias("first_pos"), "width")
    rows = per_name.unionByName(totals).collect()
    total = next(r for r in rows if r["name"] is None)
    names = [(r["name"], r["files"], r["first_pos"]) for r in rows if r["name"] is not None]
    return int(total["files"]), int(total["width"] or 1), names


def data_lines(lines: DataFrame, files: DataFrame, width: int, suffix: str = SEASON_SUFFIX) -> DataFrame:
    """Non-empty data lines of listed files with their cells: file_path,
    modified_at, line_no, the other columns of ``files`` (one row per
    file_path), fields (``width`` cells, nulls past the end).

    Lines meet their file before they are parsed: with many files both sides
    are shuffled, and a line takes a fraction of the room of its cells.
    """
    rows = listed_lines(lines, suffix).where((F.col("line_no") > 1) & (F.col("line") != ""))
    met = rows.select("file_path", "modified_at", "line_no", "line").join(files, on="file_path", how="inner")
    return with_csv_fields(met, "line", width).drop("line")


def scan_cells(lines: DataFrame, suffix: str = SEASON_SUFFIX) -> DataFrame:
    """One row per data line and header field: file_path, line_no,
    column_name, value (unquoted, untrimmed, or null). Values are always
    taken under the line's own file header."""
    heads = checkpointed_headers(lines, suffix)
    _, width, _ = header_summary(heads)
    data = data_lines(lines, heads.select("file_path", "names"), width, suffix)
    cell = F.posexplode(F.col("names")).alias("pos", "column_name")
    cells = data.select("file_path", "line_no", "fields", cell)
    return cells.select("file_path", "line_no", "column_name",
                        F.element_at(F.col("fields"), F.col("pos") + 1).alias("value"))
