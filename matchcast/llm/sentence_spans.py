"""Substring dedup by sliding runs of consecutive sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import let
from matchcast.llm.spans import without_later_runs

#: Sentences in a run, and the characters from which two make a run already.
SENTENCES = 3
LONG_PAIR = 100

#: Just after the white space that follows a full stop, ! or ?, or after a line break.
SENTENCE_START = r"(?<=[.!?。！？]\s|\n)(?=\S)"


def dedup_sentences(docs: DataFrame, long_pair: int = LONG_PAIR) -> DataFrame:
    """Cut sentences covered by a run of sentences that occurred before.

    From every sentence starts a run of three, or of two if these have
    ``long_pair`` characters together, without outer white space. All runs are hashed and compared over
    all documents; each occurrence but the first (by document id, then
    position) is cut. Sentences compare in lower case without outer white
    space; what is not cut keeps its exact characters.

    Takes rows with doc_id and text. Returns row (the input row, whatever its
    columns), text, n_cut (sentences removed) and cut_spans. Null texts count
    as empty, and texts of one sentence stay as they are. Rows that agree in
    id and text are one document. An empty table gives an empty result.
    """
    return without_later_runs(docs, _sentences, lambda pieces: _runs(pieces, long_pair), "")


def _sentences(text: Column) -> Column:
    return F.split(text, SENTENCE_START)


def _runs(pieces: Column, long_pair: int) -> Column:
    def runs(known: Column) -> Column:
        def run(i: Column) -> Column:
            one, two, three = (F.get(known, i + k) for k in range(SENTENCES))
            pair = one["chars"] + two["chars"] >= long_pair
            return F.struct(
                F.when(pair, F.xxhash64(one["hash"], two["hash"]))
                .when(three.isNotNull(), F.xxhash64(one["hash"], two["hash"], three["hash"])).alias("run"),
                i.alias("first"), F.when(pair, i + 2).otherwise(i + SENTENCES).alias("stop"))

        return F.when(F.size(known) >= 2, F.transform(F.sequence(F.lit(0), F.size(known) - 2), run))

    compared = F.transform(pieces, lambda x: F.lower(F.rtrim(F.translate(x, "\r\n\t", "   "))))
    return let(F.transform(compared, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("chars"))), runs)
