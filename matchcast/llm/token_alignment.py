"""Align the tokens of two tokenizers over a corpus and count which stand for the same bytes."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.prefix_bpe import token_bytes
from matchcast.llm.rows import plain_text, settled
from matchcast.llm.word_hashes import in_small_groups

#: The same pre-tokens as those of byte-level BPE files of the tokenizers library.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Irregular pairs, the most frequent ones, whose counts every task gets: some 6 MB. The others are joined.
COMMON_PAIRS = 1 << 18
#: Characters, and links, that a task works on at a time; a longer text makes a part of its own.
TEXT, PART = 1 << 17, 1 << 18
#: An id pair is one number: A's id times this, plus B's.
PAIR = 1 << 32


class Tokenizers:
    """Byte-level BPE (A) and a sentencepiece model (B), with the bytes of their tokens.

    Both tokenize a text with a space before it; B adds it by itself.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        self.bytes_a = token_bytes(definition)
        special = {t["id"] for t in json.loads(definition).get("added_tokens", ())}
        self.a = tiktoken.Encoding("A", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            token: i for i, token in self.bytes_a.items() if i not in special})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = {i: self._piece(i) for i in range(self.b.get_piece_size())}
        self.length_a, self.length_b = (_by_id({i: len(b) for i, b in of.items()}) for of in (self.bytes_a, self.bytes_b))
        # Pieces before byte fallbacks: B uses the latter only where it has no piece.
        first = {b: i for i, b in sorted(self.bytes_b.items(), key=lambda x: (self.b.is_byte(x[0]), x[0]), reverse=True) if b}
        #: The B id with the same bytes as each A id, or -1.
        self.same = _by_id({i: first.get(b, -1) if i not in special else -1 for i, b in self.bytes_a.items()})
        # Ids as text, each with what follows it: within its side of a group, and at the end of that side.
        self.text_a, self.text_b = (
            np.array([f"{i}{end}" for i in range(len(of)) for end in (",", last)], object)
            for of, last in ((self.length_a, "|"), (self.length_b, ";")))

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()


def _by_id(values: dict[int, int]) -> np.ndarray:
    out = np.full(max(values) + 1, -1, np.int64)
    out[list(values)] = list(values.values())
    return out


@lru_cache(maxsize=1)
def tokenizers(definition: str, model: bytes) -> Tokenizers:
    """One pair of tokenizers per Python worker."""
    return Tokenizers(definition, model)


@dataclass
class Aligned:
    """The tokens of several texts one after the other, and the links between them in byte order."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    link_text: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    regular: np.ndarray


def align(texts: list[str], both: Tokenizers) -> Aligned:
    """Cut each text's A and B tokens into groups where both end, and link tokens that share a byte.

    Every stretch between two neighbouring ends, of either side, lies in one A
    token and one B token, so it is one link. A link is regular if it is a
    whole group: one A token and one B token with the same bytes.
    """
    a_ids, b_ids = [both.a.encode_ordinary(" " + t) if t else [] for t in texts], both.b.encode(texts, num_threads=1)
    sizes = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        if text and whole == b"".join(map(both.bytes_a.__getitem__, a_ids[i])) == b"".join(map(both.bytes_b.__getitem__, b_ids[i])):
            sizes[i] = len(whole)
        else:
            a_ids[i], b_ids[i] = [], []
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a_ids, b_ids))
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b)))
    ends_a, ends_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])

    marks = np.zeros(sizes.sum() + 1, np.uint8)
    marks[ends_a] += 1
    marks[ends_b] += 2
    end = np.flatnonzero(marks)
    kind = marks[end]
    closes = kind == 3
    of_a, of_b = (np.cumsum(kind & bit > 0) - (kind & bit > 0) for bit in (1, 2))
    text = np.searchsorted(np.cumsum(sizes), end)
    regular = closes & np.concatenate([[True], closes[:-1]])[: len(closes)]
    link_a, link_b = a[of_a], b[of_b]

    # Tokens in the order in which the groups are written: A's side of a group, then B's.
    last_a, last_b = closes[np.searchsorted(end, ends_a)], closes[np.searchsorted(end, ends_b)]
    place_a = np.arange(len(a)) + np.concatenate([[0], np.flatnonzero(last_b) + 1])[np.cumsum(last_a) - last_a]
    place_b = np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]
    written = np.empty(len(a) + len(b), object)
    written[place_a] = both.text_a[2 * a + last_a]
    written[place_b] = both.text_b[2 * b + last_b]
    stops = np.cumsum(n_a + n_b)
    groups = ["".join(written[stop - n : stop].tolist())[:-1] for stop, n in zip(stops, n_a + n_b, strict=True)]
    return Aligned(n_a, n_b, np.bincount(text[closes], minlength=len(texts)), groups,
                   text, link_a, link_b, regular & (both.same[link_a] == link_b))


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.ListArray:
    """One list per owner from 0 to n - 1; owners in ascending order."""
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), values)


def aligned_documents(docs: DataFrame, definition: str, model: bytes, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How well each document's tokens match between two tokenizers, given how often they do so in the corpus.

    Takes rows with doc_id and text, a byte-level BPE file's text (A) and a
    sentencepiece model's bytes (B). Both tokenize a space and the text;
    special tokens' names in it are plain text. The tokens of both are cut
    into groups at bytes where both end, and an A and a B token are linked if
    they share bytes. An id pair's count is its number of links in the corpus.

    Returns per row doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose pair has its B id's highest count), count_sum (of the counts
    over all links) and groups_sha256, a digest of "a1,a2|b1;a3|b2". Texts
    that are null or empty, or whose tokens don't give back their bytes, have
    no tokens: zeros and an empty digest. Repeated rows count as often as they
    occur. Other columns are left out.

    Most groups are one A token and the B token with the same bytes, which a
    table by A id tells. These are counted in vectors as long as the
    vocabulary; only links of other groups are shuffled as pairs. Their counts
    come back to the documents as a table of the ``common_pairs`` most
    frequent, and by a join for the rest.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", plain_text().alias("text"))
    aligned = settled(texts.mapInArrow(
        lambda batches: _aligned(batches, definition, model),
        f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "regular array<int>, irregular array<long>"))

    same = Tokenizers(definition, model).same
    counts = pair_counts(aligned, same)
    # Regular pairs are at most as many as A has ids.
    common = counts.where("regular").unionByName(
        counts.where("NOT regular").orderBy(F.desc("n"), "pair").limit(common_pairs)).select("pair", "n", "best")
    table = PairTable(*common.toPandas().sort_values("pair").to_numpy(np.int64).T, same)
    summed = settled(aligned.mapInArrow(
        lambda batches: _summed(batches, table),
        f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "n_best long, count_sum long, rare array<long>"))
    rare = summed.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("links"))
    rest = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more"))
    return summed.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """(pair, n, regular, best): links of each id pair in the corpus, and whether no pair of its B id has more."""
    counts = settled(aligned.select("regular", "irregular").mapInArrow(
        lambda batches: _counted(batches, same), "pair long, n long, regular boolean").groupBy("pair").agg(
        F.sum("n").alias("n"), F.max("regular").alias("regular")))
    highest = counts.groupBy((F.col("pair") % PAIR).alias("b")).agg(F.max("n").alias("highest"))
    return settled(counts.join(highest, F.col("pair") % PAIR == F.col("b")).select(
        "pair", "n", "regular", (F.col("n") == F.col("highest")).alias("best")))


class PairTable:
    """Counts of known pairs: of regular ones by A id, of the others by search."""

    def __init__(self, pairs: np.ndarray, n: np.ndarray, best: np.ndarray, same: np.ndarray) -> None:
        self.pairs, self.n, self.best = pairs, n, best
        a, b = pairs // PAIR, pairs % PAIR
        one = same[a] == b
        self.regular_n, self.regular_best = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
        self.regular_n[a[one]], self.regular_best[a[one]] = n[one], best[one]


def _aligned(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    both = tokenizers(definition, model)
    for batch in batches:
        texts = batch["text"].to_pylist()
        for part in in_small_groups(list(map(len, texts)), TEXT):
            found, n = align(texts[part], both), part.stop - part.start
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups]
            other = ~found.regular
            yield pa.RecordBatch.from_arrays([
                batch["row"][part], batch["doc_id"][part], *map(pa.array, (
                    found.n_a, found.n_b, found.n_groups, np.bincount(found.link_text, minlength=n), digests)),
                _lists(found.link_a[found.regular].astype(np.int32), found.link_text[found.regular], n),
                _lists(found.link_a[other] * PAIR + found.link_b[other], found.link_text[other], n),
            ], ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "regular", "irregular"])


def _in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most PART links each, or one text."""
    links = sum(batch[c].value_lengths().to_numpy(zero_copy_only=False) for c in ("regular", "irregular"))
    for part in in_small_groups(links.tolist(), PART):
        yield batch[part]


def _counted(batches: Iterator[pa.RecordBatch], same: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links of a task's rows: irregular pairs part by part, regular ones at the end, from one vector by A id."""
    found = lambda pairs, n, regular: pa.RecordBatch.from_arrays(
        [pa.array(pairs), pa.array(n), pa.array(np.full(len(n), regular))], ["pair", "n", "regular"])
    counts = np.zeros(len(same), np.int64)
    for batch in batches:
        regular, irregular = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("regular", "irregular"))
        for at in range(0, len(regular), PART):
            counts += np.bincount(regular[at : at + PART], minlength=len(same))
        for at in range(0, len(irregular), PART):
            yield found(*np.unique(irregular[at : at + PART], return_counts=True), False)
    a = np.flatnonzero(counts)
    yield found(a * PAIR + same[a], counts[a], True)


def _summed(batches: Iterator[pa.RecordBatch], table: PairTable) -> Iterator[pa.RecordBatch]:
    """Sums over each text's links of known pairs; the pairs that the table lacks stay as a list."""
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    for part in (part for batch in batches for part in _in_parts(batch)):
        regular, irregular = (part[c].flatten().to_numpy(zero_copy_only=False) for c in ("regular", "irregular"))
        stop, stop_irregular = (np.cumsum(part[c].value_lengths().to_numpy(zero_copy_only=False)) for c in ("regular", "irregular"))
        at = np.searchsorted(table.pairs, irregular)
        known = np.zeros(len(irregular), bool)
        inside = at < len(table.pairs)
        known[inside] = table.pairs[at[inside]] == irregular[inside]
        at[~known] = len(table.pairs)  # stands for a pair that counts nothing here
        totals = [
            pa.array(_per_text(by_a[regular], stop) + _per_text(np.append(by_pair, 0)[at], stop_irregular))
            for by_a, by_pair in ((table.regular_best, table.best), (table.regular_n, table.n))]
        rest = np.concatenate([[0], np.cumsum(~known)])
        rare = pa.ListArray.from_arrays(np.concatenate([[0], rest[stop_irregular]]).astype(np.int32), irregular[~known])
        yield pa.RecordBatch.from_arrays([*[part[c] for c in names], *totals, rare], [*names, "n_best", "count_sum", "rare"])


def _per_text(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sums of the values up to each stop from the one before."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[stops], prepend=0)
