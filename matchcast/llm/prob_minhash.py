"""Near-duplicate documents by ProbMinHash signatures, banding and an exact check."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.bit_maps import bit_map, may_hold
from matchcast.llm.components import components, renamed
from matchcast.llm.copies import with_first_copy
from matchcast.llm.rows import plain_text, settled
from matchcast.llm.word_hashes import WordHasher, in_small_groups, mixed, shingles

WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold shares none of 20 bands of 4 registers once in 40,000 times.
BANDS, ROWS = 20, 4
#: Turns in which buckets elect a hub before the members still open are compared with each other.
HUB_TURNS = 2
#: Bits of the map that tells which documents have candidates: 8 MB, however many there are.
SIEVE = 1 << 26
#: Documents and shingles per side of a block aimed at.
BLOCK, BLOCK_SHINGLES = 1000, 1_000_000
#: Up to so many documents of a block, a shingle's pairs are counted one by one; above, by a matrix product.
FEW, COLUMNS = 16, 2048


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``similarity`` or more.

    Takes rows with an integer doc_id and text. Returns doc_id, class_id (the
    smallest doc_id reachable over links between similar texts) and kept
    (doc_id = class_id), one row per distinct doc_id.

    1. Every text gets a ProbMinHash signature of its shingles, weighted by
       their damped frequency. Texts with the same words are one from here on.
    2. Texts that agree in a band of the signature are candidates. Each band's
       bucket elects a hub, and members are compared with it. That joins most
       copies by few comparisons, and buckets whose members are now one class
       are done. In the others, after two hubs, all members of different
       classes are compared with each other, in blocks of bounded size.
    3. A candidate counts if the exact similarity reaches the threshold.

    Words are runs of letters and digits in lower case. Texts of fewer than
    five words are one shingle; those without words (null, empty) are classes
    of their own. Rows without a doc_id are left out, and rows that share one
    count as one document. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_text().alias("text")).where("doc_id IS NOT NULL")
    signed = settled(texts.mapInPandas(
        _signatures, "doc_id long, same1 long, same2 long, n_shingles int, bands array<long>"))
    copies = settled(with_first_copy(signed, "doc_id").select(
        "doc_id", "first", "n_shingles", F.when(F.col("doc_id") == F.col("first"), F.col("bands")).alias("bands")))
    members = settled(_shared(copies.where("bands IS NOT NULL AND n_shingles > 0").select(
        F.col("doc_id").alias("doc"), "n_shingles", F.explode("bands").alias("bucket"))))
    classes = _classes(members, texts, similarity).select((-F.col("node")).alias("negated"), "component")
    return (
        copies.join(classes, -F.col("first") == F.col("negated"), "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def _shared(members: DataFrame) -> DataFrame:
    """Members of buckets with more than one document, and how many others each meets over all its buckets.

    In a group of texts edited one by one, the text they came from meets the most.
    """
    shared = members.groupBy("bucket").count().where("count > 1").select((-F.col("bucket")).alias("negated"), "count")
    met = members.join(shared, -F.col("bucket") == F.col("negated"))
    return met.groupBy("doc", "n_shingles").agg(
        F.sum("count").alias("n_met"), F.collect_set("bucket").alias("buckets")).select(
        "doc", "n_shingles", "n_met", F.explode("buckets").alias("bucket"))


def _classes(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of documents linked by similar texts; see near_duplicate_classes for the rounds."""
    wanted = members.select("doc").distinct()
    # Texts stay where they are read: a map of fixed size says which are wanted. A few more pass, and are joined with nothing.
    sieve = bit_map(wanted, "doc", SIEVE)
    sets = settled(texts.mapInPandas(lambda batches: _shingle_sets(batches, sieve), "doc long, shingles array<int>"))
    classes = wanted.select(F.col("doc").alias("node"), F.col("doc").alias("component"))
    members = members.withColumn("class", F.col("doc"))
    tried: DataFrame | None = None
    for turn in range(HUB_TURNS):
        pairs = _hub_pairs(members, turn, similarity)
        pairs = settled(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        merged = _merged(_similar(pairs, sets, similarity))
        classes, members = renamed(classes, "component", merged), renamed(members, "class", merged)
        members = settled(_unsettled(members, turn))
        tried = pairs.select("a", "b") if tried is None else tried.union(pairs.select("a", "b"))
    return renamed(classes, "component", _merged(_block_links(members, sets, similarity)))


def _merged(found: DataFrame) -> DataFrame:
    """(node, up) of classes that links between class_a and class_b join."""
    return components(found.select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))).select(
        "node", F.col("component").alias("up"))


def _unsettled(members: DataFrame, turn: int) -> DataFrame:
    """Members of buckets that still hold documents of more than one class, without hubs that all others have met."""
    buckets = members.groupBy("bucket").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.min(_rank()).alias("hub")).where(
        "low <> high").select((-F.col("bucket")).alias("negated"), F.col("hub.doc").alias("hub"))
    left = members.join(buckets, -F.col("bucket") == F.col("negated"))
    return (left.where("doc <> hub") if turn else left).select(members.columns)


def _rank() -> Column:
    """The order in which a bucket's documents become its hub: those that meet most others come first."""
    return F.struct((-F.col("n_met")).alias("rank"), "doc")


def _hub_pairs(members: DataFrame, turn: int, similarity: float) -> DataFrame:
    """(a, b, class_a, class_b) of members and their bucket's hub of this turn, if of two classes and of similar size.

    At first each member meets only the most preferred of its hubs: that joins
    most copies by one comparison each. Later it meets the hubs of all its
    buckets that are still of several classes.
    """
    hubs = members.groupBy("bucket").agg(F.min(F.struct((-F.col("n_met")).alias("rank"), "doc", "n_shingles", "class")).alias("hub")).select(
        (-F.col("bucket")).alias("negated"), "hub")
    met = (
        members.join(hubs, -F.col("bucket") == F.col("negated"))
        .where(F.col("class") != F.col("hub.class"))
        .where(F.least("n_shingles", "hub.n_shingles") >= similarity * F.greatest("n_shingles", "hub.n_shingles"))
    )
    if turn == 0:
        met = met.groupBy("doc", "class").agg(F.min("hub").alias("hub"))
    ends = F.array_sort(F.array(F.struct("doc", "class"), F.struct("hub.doc", "hub.class")))
    return met.select(ends.alias("ends")).select(
        F.col("ends")[0]["doc"].alias("a"), F.col("ends")[1]["doc"].alias("b"),
        F.col("ends")[0]["class"].alias("class_a"), F.col("ends")[1]["class"].alias("class_b")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The classes of those pairs whose exact Jaccard similarity reaches the threshold."""
    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a").join(two, "b")
        .select("class_a", "class_b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(F.col("common") >= similarity * (F.col("both") - F.col("common"))).select("class_a", "class_b")
    )


def _block_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(class_a, class_b) that join all similar documents of different classes within each bucket.

    A bucket's main class is its largest. The other members are dealt over
    blocks and meet each other and the main class; members of the main class
    do not meet. Buckets with the same members count once.
    """
    chunks = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_SHINGLES)).cast("int")
    by_class = members.groupBy("bucket", "class").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"),
        F.bit_xor(F.xxhash64("doc")).alias("same1"), F.bit_xor(F.xxhash64(F.lit(1), "doc")).alias("same2"))
    buckets = by_class.groupBy("bucket").agg(
        F.max(F.struct("n", "class", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"),
        F.bit_xor("same1").alias("same1"), F.bit_xor("same2").alias("same2")).where(F.col("n") > F.col("main.n"))
    buckets = buckets.groupBy("same1", "same2").agg(F.min(F.struct(
        "bucket", F.col("main.class").alias("main"), chunks(F.col("main.n"), F.col("main.size")).alias("n_main"),
        chunks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("n_rest"))).alias("of")).select(
            (-F.col("of.bucket")).alias("negated"), "of.main", "of.n_main", "of.n_rest")
    # Chunks from n_rest on hold the main class. Chunk i meets itself and chunk j, for each i < n_rest and j > i.
    apart = F.col("class") != F.col("main")
    spread = lambda n: F.pmod(F.xxhash64("doc"), n).cast("int")
    own = F.when(apart, spread(F.col("n_rest"))).otherwise(F.col("n_rest") + spread(F.col("n_main")))
    others = F.filter(
        F.sequence(F.lit(0), F.col("n_rest") + F.when(F.col("apart"), F.col("n_main")).otherwise(0) - 1),
        lambda k: k != F.col("own"))
    return (
        members.join(buckets, -F.col("bucket") == F.col("negated"))
        .select("bucket", "doc", "class", own.alias("own"), apart.alias("apart"), "n_rest", "n_main")
        .select("bucket", "doc", "class", "own", F.explode(others).alias("other"))
        .join(sets.select((-F.col("doc")).alias("not_doc"), "shingles"), -F.col("doc") == F.col("not_doc"))
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                "class", "shingles", (F.col("own") < F.col("other")).alias("left"))
        .groupBy("bucket", "i", "j")
        .applyInPandas(lambda block: _links_within(block, similarity), "class_a long, class_b long")
    )


def _links_within(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of the block's left documents to each other and to the rest, at most one per document."""
    block = block.sort_values("left", ascending=False)
    of, n_left = block["class"].to_numpy(), int(block["left"].sum())
    size = block["shingles"].map(len).to_numpy()
    common = _common(block["shingles"].tolist(), size, n_left)
    linked = common >= similarity * (size[:n_left, None] + size - common)
    one, two = np.nonzero(np.triu(linked & (of[:n_left, None] != of), 1))
    label = np.arange(len(of))
    while True:  # the smallest number spreads through each linked group
        before = label.copy()
        np.minimum.at(label, one, label[two])
        np.minimum.at(label, two, label[one])
        label = label[label]
        if (before == label).all():
            break
    moved = label != np.arange(len(of))
    return pd.DataFrame({"class_a": of[moved], "class_b": of[label[moved]]})


def _common(sets: list[np.ndarray], size: np.ndarray, n_left: int) -> np.ndarray:
    """How many shingles each of the first ``n_left`` sets shares with each later set, exactly."""
    n = len(sets)
    value, row = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(value, kind="stable")
    value, row = value[order], row[order]
    counts = np.diff(np.flatnonzero(np.diff(value, prepend=~value[:1])), append=len(value))
    often = np.repeat(counts > FEW, counts)
    common = np.zeros((n_left, n))
    column, holder = np.repeat(np.cumsum(counts > FEW) - 1, counts)[often], row[often]
    for start in range(0, int((counts > FEW).sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((n, COLUMNS), np.float32)
        holds[holder[a:b], column[a:b] - start] = 1
        common += holds[:n_left] @ holds.T
    value, row = value[~often], row[~often]
    for k in range(1, FEW):
        both = (value[k:] == value[:-k]) & (row[:-k] < n_left)
        if both.any():
            common += np.bincount(row[:-k][both] * n + row[k:][both], minlength=n_left * n).reshape(n_left, n)
    return common


def _shingle_sets(batches: Iterator[pd.DataFrame], sieve: np.ndarray) -> Iterator[pd.DataFrame]:
    """Distinct shingles, as 32-bit hashes, of each text whose id may be wanted."""
    hasher = WordHasher()
    for batch in batches:
        batch = batch[may_hold(sieve, batch["doc_id"].to_numpy())]
        for part in in_small_groups(batch["text"].str.len()):
            rows = batch.iloc[part]
            value, text = shingles(*hasher(rows["text"].tolist()), WORDS)
            ends = np.searchsorted(text, np.arange(len(rows) + 1))
            short = value.astype(np.uint32).view(np.int32)
            yield pd.DataFrame({"doc": rows["doc_id"].to_numpy(), "shingles": [
                np.unique(short[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]})


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    for batch in batches:
        for part in in_small_groups(batch["text"].str.len()):
            rows = batch.iloc[part]
            words, counts = hasher(rows["text"].tolist())
            value, text = shingles(words, counts, WORDS)
            element, owner, weight = _weighted(value, text)
            registers = prob_minhash(element, owner, weight, len(rows), BANDS * ROWS).reshape(len(rows), BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
            for k in range(ROWS):
                bands = mixed(bands * np.uint64(3) + registers[:, :, k])
            ends = np.cumsum(counts)
            same = np.array([_digest(words[end - n : end]) for end, n in zip(ends, counts, strict=True)], np.int64)
            ids = rows["doc_id"].to_numpy()
            same[counts == 0] = np.stack([ids[counts == 0], np.full((counts == 0).sum(), -1)], 1)
            yield pd.DataFrame({
                "doc_id": ids, "same1": same[:, 0], "same2": same[:, 1],
                "n_shingles": np.bincount(owner, minlength=len(rows)), "bands": list(bands.view(np.int64))})


def _digest(words: np.ndarray) -> np.ndarray:
    return np.frombuffer(hashlib.blake2b(words.tobytes(), digest_size=16).digest(), np.int64)


def _weighted(value: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text and their weights, 1 + log of the frequency.

    The text's number takes the upper 20 bits of the sort key: a group of
    texts has fewer than 2**20 texts with a word.
    """
    keys = np.sort((text.astype(np.uint64) << np.uint64(44)) | (value >> np.uint64(20)))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    frequency = np.diff(first, append=len(keys))
    keys = keys[first]
    return mixed(keys & np.uint64((1 << 44) - 1)), (keys >> np.uint64(44)).astype(np.int64), 1 + np.log(frequency)


def prob_minhash(element: np.ndarray, owner: np.ndarray, weight: np.ndarray, n: int, m: int) -> np.ndarray:
    """ProbMinHash signatures, shape (n, m), of n weighted sets given as (element, owner, weight).

    Each element sends a Poisson process with its weight as the rate; every
    arrival goes to a random register, which keeps the element that came
    first. An element stops once its arrivals come later than all registers of
    its set have theirs. Two sets agree in a register with the probability of
    their weighted (probability) Jaccard similarity. Empty sets give zeros.
    """
    times, winners = np.full(n * m, np.inf), np.zeros(n * m, np.uint64)
    time, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        state = mixed(element + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        register = owner * m + ((state & np.uint64(0x7FFFFFFF)) % np.uint64(m)).astype(np.int64)
        np.minimum.at(times, register, time)
        first = times[register] == time
        winners[register[first]] = element[first]
        open_ = time < times.reshape(n, m).max(axis=1)[owner]
        element, owner, weight, time = element[open_], owner[open_], weight[open_], time[open_]
    return winners.reshape(n, m)
