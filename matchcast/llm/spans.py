"""Find runs of text pieces that occur elsewhere in a corpus, and cut the later ones.

A text is an array of pieces (lines, sentences); a run is a few consecutive
pieces, known by a 64-bit hash. Of all places where a run occurs, the first by
(document id, position) stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import let, packed, plain_text


def without_later_runs(
    docs: DataFrame,
    split: Callable[[Column], Column],
    runs: Callable[[Column], Column],
    glue: str,
) -> DataFrame:
    """Each row of ``docs`` with the pieces that a later run covers cut out.

    ``split`` turns a text into its pieces, and ``runs`` the pieces into an
    array of (run, first, stop): the run's hash, or null for none, and the
    pieces it covers, counted from 0. Of two runs of a text, the one that
    starts later must not end earlier.

    Returns row (the input row), text (what is left), n_cut (pieces cut) and
    cut_spans, an array of the (first, stop) covered.

    Rows that agree in id and text are one document: all keep the same pieces.
    """
    keyed = packed(docs, doc_id=F.col("doc_id"), text=plain_text()).withColumn("text_key", F.xxhash64("text"))
    # The outer form, since for the plain one Spark computes the runs twice, to skip texts without any.
    found = keyed.select("doc_id", "text_key", F.inline_outer(let(split(F.col("text")), runs))).where("run IS NOT NULL")
    # Negating the run makes the join deal this side anew, so that both sides
    # are plain shuffles and adaptive execution can split a very common run.
    repeated = (
        found.groupBy("run")
        .agg(F.min(F.struct("doc_id", "first")).alias("kept"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
        .select((-F.col("run")).alias("negated"), "kept")
    )
    later = (
        found.join(repeated, -F.col("run") == F.col("negated"))
        .where(~(F.struct("doc_id", "first").eqNullSafe(F.col("kept"))))
        .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"))
        .agg(F.sort_array(F.collect_set(F.struct("first", "stop"))).alias("cuts"))
    )
    joined = keyed.join(
        later, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_key") == F.col("cut_key")), "left"
    )
    left = let(split(F.col("text")), lambda pieces: let(F.col("cuts"), lambda cuts: _between(pieces, cuts)))
    return joined.withColumn("left", F.when(F.col("cuts").isNotNull(), left)).select(
        "row",
        F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join("left.pieces", glue)).alias("text"),
        F.coalesce("left.n_cut", F.lit(0)).alias("n_cut"),
        F.coalesce("cuts", F.array().cast("array<struct<first:int,stop:int>>")).alias("cut_spans"),
    )


def _between(pieces: Column, cuts: Column) -> Column:
    """The pieces outside all cuts, in order: those before each cut, then those after the last."""
    end = F.array(F.struct(F.size(pieces).alias("first"), F.size(pieces).alias("stop")))

    def before(cut: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(cuts, i - 1)["stop"])
        return F.slice(pieces, start + 1, F.greatest(F.lit(0), cut["first"] - start))

    left = F.flatten(F.transform(F.concat(cuts, end), before))
    return let(left, lambda x: F.struct(x.alias("pieces"), (F.size(pieces) - F.size(x)).alias("n_cut")))
