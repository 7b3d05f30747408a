"""Line dedup by overlapping windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import let
from matchcast.llm.spans import without_later_runs

LINES = 3


def dedup_lines(docs: DataFrame, lines: int = LINES) -> DataFrame:
    """Cut lines that repeat a window of ``lines`` consecutive lines seen before.

    Every window of consecutive lines is hashed, compared over all documents,
    and each occurrence but the first (by document id, then position) is cut;
    overlapping windows cut a longer repeated block as a whole. Lines compare
    without outer white space. Windows of blank lines only don't count, and
    texts with fewer lines than a window stay as they are.

    Takes rows with doc_id and text. Returns row (the input row, whatever its
    columns), text, n_cut (lines removed) and cut_spans. Null texts count as
    empty. Rows that agree in id and text are one document. An empty table
    gives an empty result.
    """
    return without_later_runs(docs, _lines, lambda pieces: _windows(pieces, lines), "\n")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _windows(pieces: Column, lines: int) -> Column:
    def known(line: Column) -> Column:
        """The line's hash, null for a blank one."""
        return let(F.trim(F.translate(line, "\r\t", "  ")), lambda x: F.when(x != "", F.xxhash64(x)))

    def windows(known: Column) -> Column:
        def window(i: Column) -> Column:
            each = [F.get(known, i + k) for k in range(lines)]
            run = F.when(F.coalesce(*each).isNotNull(), F.xxhash64(*[F.coalesce(x, F.lit(0)) for x in each]))
            return F.struct(run.alias("run"), i.alias("first"), (i + lines).alias("stop"))

        return F.when(F.size(known) >= lines, F.transform(F.sequence(F.lit(0), F.size(known) - lines), window))

    return let(F.transform(pieces, known), windows)
