"""Find benchmark passages in documents by a prefix-filtered join of word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.bit_maps import bit_map, may_hold
from matchcast.llm.rows import plain_text, settled
from matchcast.llm.word_hashes import WordHasher, in_small_groups, mixed, word_bytes

#: Words in a window, and in the shingles by which windows are found.
WINDOW, SHINGLE = 10, 5
#: Bits of the map that tells which shingles are looked for: 2 MB, whatever the benchmark's size.
SIEVE = 1 << 24


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Count each document's words that stand inside a window of a benchmark item.

    A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer. Words are runs of ASCII letters and digits and of all
    characters beyond ASCII; only A-Z compare in lower case.

    1. All benchmark shingles are counted over all documents. A window with a
       shingle that no document holds can't occur.
    2. A window must occur in full, so any one of its shingles will find it:
       the rarest does. Documents are searched for these alone.
    3. Where one stands, the window's place follows. It must fit into the
       document, and all its words must be the same.

    Takes documents with doc_id and text, and items with item_id and text.
    Returns per document doc_id, n_words, n_hit (words within any occurrence),
    items (ids of the items that occur, as sorted distinct text) and
    contaminated (n_hit > 0). Null and empty texts have no words. Each input
    row gives one row, repeated rows and ids too. Items without an id hit
    words, but aren't listed. Without items or documents nothing is hit.
    Other columns are left out.
    """
    texts = docs.select("doc_id", plain_text().alias("text"))
    windows = settled(benchmark.select(F.col("item_id").cast("string").alias("item_id"), plain_text().alias("text")).mapInPandas(
        lambda batches: _windows(batches, window),
        "item_id string, words string, n_words int, at int, shingle long"))
    wanted = _rarest_shingles(windows, texts)
    found = settled(_searched(texts, wanted))

    places = found.where("shingle IS NOT NULL").join(wanted, "shingle").select(
        "row", "at", "first", "near", "words", "n_words", (F.col("at") - F.col("offset")).alias("start"))
    same = F.array_join(F.slice("near", F.col("start") - F.col("first") + 1, F.col("n_words")), " ") == F.col("words")
    fits = (F.col("start") >= F.col("first")) & (F.col("start") + F.col("n_words") <= F.col("first") + F.size("near"))
    hits = settled(places.where(fits).where(same).select("row", "start", "n_words", "words").distinct())

    covered = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "n_words"))).alias("places")).select(
        "row", _covered("places").alias("n_hit"))
    items = hits.select("row", "words").distinct().join(
        windows.where("item_id IS NOT NULL").select("words", "item_id").distinct(), "words").groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"))
    return (
        found.where("shingle IS NULL").select("row", "doc_id", F.col("at").cast("long").alias("n_words"))
        .join(covered, "row", "left").join(items, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
    )


def _rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """(shingle, offset, words, n_words): for each window that can occur, its rarest shingle and where that stands in it."""
    lengths = _lengths(windows)
    sieve = bit_map(windows, "shingle", SIEVE)
    counts = texts.select("text").mapInPandas(lambda batches: _counted(batches, lengths, sieve), "shingle long, n long").groupBy(
        "shingle").agg(F.sum("n").alias("n"))
    known = windows.select("words", "n_words", "at", "shingle").distinct().join(counts, "shingle", "left")
    return settled(known.groupBy("words", "n_words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).alias("rarest")).where("rarest.n > 0").select(
        "rarest.shingle", F.col("rarest.at").alias("offset"), "words", "n_words"))


def _lengths(windows: DataFrame) -> list[int]:
    """Shingle lengths in use: SHINGLE, and those of items with fewer words."""
    return [r[0] for r in windows.select(F.least("n_words", F.lit(SHINGLE))).distinct().collect()]


def _searched(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per document a row with its number of words in ``at``, and one for each place that may hold a wanted shingle.

    Such a row has the words near the place, from word ``first`` on: as many
    as any window around it can have.
    """
    lengths = _lengths(wanted)
    reach = wanted.agg(F.max("n_words")).first()[0] or 0
    sieve = bit_map(wanted, "shingle", SIEVE)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        lambda batches: _found(batches, lengths, sieve, reach),
        f"row long, doc_id {kind}, at int, shingle long, first int, near array<string>")


def _covered(places: str) -> Column:
    """Words within any of the sorted (start, n_words)."""
    state = lambda end, n: F.struct(end.cast("long").alias("end"), n.cast("long").alias("n"))

    def add(so_far: Column, place: Column) -> Column:
        stop = (place["start"] + place["n_words"]).cast("long")
        new = F.greatest(F.lit(0), stop - F.greatest(so_far["end"], place["start"]))
        return state(F.greatest(so_far["end"], stop), so_far["n"] + new)

    return F.aggregate(places, state(F.lit(0), F.lit(0)), add, lambda s: s["n"])


def _shingles(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the place of each in ``words``."""
    n = max(0, len(words) - length + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.flatnonzero(text[:n] == text[length - 1 :])
    value = np.full(n, length, np.uint64)
    for k in range(length):
        value = mixed(value * np.uint64(3) + words[k : k + n])
    return value.view(np.int64)[place], place


def _windows(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """A row for each shingle of each window."""
    hasher = WordHasher()
    for batch in batches:
        for item, text in zip(batch["item_id"], batch["text"], strict=True):
            words = [w.decode() for w in word_bytes(text)]
            if not words:
                continue
            size = min(window, len(words))
            shingles, _ = _shingles(*hasher([text], str), min(SHINGLE, size))
            per_window = size - min(SHINGLE, size) + 1
            start = np.arange(len(words) - size + 1).repeat(per_window)
            at = np.tile(np.arange(per_window), len(words) - size + 1)
            yield pd.DataFrame({
                "item_id": item, "words": [" ".join(words[s : s + size]) for s in start], "n_words": size, "at": at,
                "shingle": shingles[start + at]})


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Small groups of texts with their words' hashes and numbers of words."""
    hasher = WordHasher()
    for batch in batches:
        for part in in_small_groups(batch["text"].str.len()):
            rows = batch.iloc[part]
            yield rows, *hasher(rows["text"].tolist(), str)


def _counted(batches: Iterator[pd.DataFrame], lengths: list[int], sieve: np.ndarray) -> Iterator[pd.DataFrame]:
    for _, words, counts in _hashed(batches):
        for length in lengths:
            shingles, _ = _shingles(words, counts, length)
            value, n = np.unique(shingles[may_hold(sieve, shingles)], return_counts=True)
            yield pd.DataFrame({"shingle": value, "n": n})


def _found(batches: Iterator[pd.DataFrame], lengths: list[int], sieve: np.ndarray, reach: int) -> Iterator[pd.DataFrame]:
    names = ["row", "doc_id", "at", "shingle", "first", "near"]
    for texts, words, counts in _hashed(batches):
        yield pd.DataFrame({
            "row": texts["row"], "doc_id": texts["doc_id"], "at": counts, "shingle": None, "first": None, "near": None})
        starts = np.cumsum(counts) - counts
        for length in lengths:
            shingles, place = _shingles(words, counts, length)
            hit = may_hold(sieve, shingles)
            shingles, place = shingles[hit], place[hit]
            text = np.searchsorted(starts, place, "right") - 1
            rows, last, here = [], -1, []
            for shingle, at, k in zip(shingles.tolist(), (place - starts[text]).tolist(), text.tolist(), strict=True):
                if k != last:
                    last, here = k, word_bytes(texts["text"].iloc[k])
                first = max(0, at + length - reach)
                rows.append((texts["row"].iloc[k], None, at, shingle, first, [w.decode() for w in here[first : at + reach]]))
            if rows:
                yield pd.DataFrame(rows, columns=names)
