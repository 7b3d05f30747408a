"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.rows import plain_text

#: Permitted sequence lengths in bytes, as byte-level models take them.
CAPACITIES = (2048, 4096, 8192, 16384)
#: A sequence costs as much as its length, a fixed start, and attention, which grows
#: with the square: at ATTENTION bytes it costs as much as everything else.
START = 64
ATTENTION = 65_536
#: Pieces packed together; a task with more goes on with the next group.
GROUP = 50_000

Piece = tuple[int, int, int]  # row in the group, start, length


def text_bytes() -> Column:
    """Bytes of the text in UTF-8 and one end mark."""
    return F.octet_length(plain_text()) + 1


def pack(docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Assign every document to bins of the permitted lengths, with little room left.

    Longest first, each piece goes to the bin with the least room that still
    takes it. If none does, a bin opens, of the length that costs least per
    unit given what the group still has to pack (:func:`cost`). Long bins cost
    more, short ones are harder to fill, so a group is packed once with each
    permitted length as the shortest to open, and the cheapest outcome stays.
    At the end each bin shrinks to the smallest permitted length that holds
    its contents. A document
    longer than the largest length is cut into pieces of that length and a rest.

    Takes rows with doc_id and text; ``length`` is a document's length (by
    default its UTF-8 bytes and an end mark; pass a column of token counts for
    a tokenizer's). Returns one row per bin: bin_id, capacity, used, and
    pieces, an array of (doc_id, start, length) in the bin's order. Null texts
    count as empty. Repeated rows are packed as often as they occur; those of
    length 0 or null go nowhere. Other columns are left out.

    Each task packs the rows it reads, in groups of bounded size, so nothing
    is shuffled, however many documents there are. Which documents share a bin,
    and bin_id, therefore depend on how the rows are split into partitions.
    """
    sizes = sorted(set(capacities))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        for ids, lengths in _groups(batches, sizes[-1]):
            rows = []
            for capacity, used, pieces in pack_group(lengths, sizes):
                rows.append((number, capacity, used, [{"doc_id": ids[i], "start": a, "length": n} for i, a, n in pieces]))
                number += 1
            yield pd.DataFrame(rows, columns=["bin_id", "capacity", "used", "pieces"])

    return docs.select("doc_id", (length if length is not None else text_bytes()).cast("long").alias("length")).where(
        "length > 0").mapInPandas(
        packed, f"bin_id long, capacity int, used int, pieces array<struct<doc_id:{kind},start:long,length:int>>")


def _groups(batches: Iterator[pd.DataFrame], largest: int) -> Iterator[tuple[list, list[int]]]:
    """Ids and lengths, in groups of at most GROUP pieces or one document."""
    ids: list = []
    lengths: list[int] = []
    pieces = 0
    for batch in batches:
        for doc, n in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["length"], strict=True):
            more = -(-n // largest)
            if ids and pieces + more > GROUP:
                yield ids, lengths
                ids, lengths, pieces = [], [], 0
            ids.append(doc)
            lengths.append(int(n))
            pieces += more
    if ids:
        yield ids, lengths


def cost(size: int) -> float:
    """What training on a sequence of a permitted length costs, in units of length."""
    return START + size + size * size / ATTENTION


def pack_group(lengths: Sequence[int], sizes: Sequence[int]) -> list[tuple[int, int, list[Piece]]]:
    """(capacity, used, pieces) of each bin; ``sizes`` in ascending order."""
    largest = sizes[-1]
    pieces = [(i, at, min(largest, n - at)) for i, n in enumerate(lengths) for at in range(0, n, largest)]
    pieces.sort(key=lambda p: (-p[2], p[0], p[1]))
    tried = (_downsized(_best_fit(pieces, sizes[k:]), sizes) for k in range(len(sizes)))
    return min(tried, key=lambda bins: sum(cost(capacity) for capacity, _, _ in bins))


def _best_fit(pieces: Sequence[Piece], sizes: Sequence[int]) -> list[list[Piece]]:
    """Bins of pieces, which come longest first; ``sizes`` are the lengths that may be opened."""
    left = sum(p[2] for p in pieces)
    rooms: list[tuple[int, int]] = []  # (room, bin), ascending
    bins: list[list[Piece]] = []
    for piece in pieces:
        n = piece[2]
        at = bisect_left(rooms, (n, -1))
        if at < len(rooms):
            room, k = rooms.pop(at)
        else:
            room, k = _least_cost(n, left, sizes), len(bins)
            bins.append([])
        bins[k].append(piece)
        left -= n
        if room > n:
            insort(rooms, (room - n, k))
    return bins


def _downsized(bins: list[list[Piece]], sizes: Sequence[int]) -> list[tuple[int, int, list[Piece]]]:
    """Each bin with the smallest permitted length that holds its contents, and how much they fill."""
    filled = ((sum(p[2] for p in held), held) for held in bins)
    return [(sizes[bisect_left(sizes, used)], used, held) for used, held in filled]


def _least_cost(n: int, left: int, sizes: Sequence[int]) -> int:
    """The length with the least cost per unit it will hold: this piece and what is left to fill the room."""
    return min((s for s in sizes if s >= n), key=lambda s: (cost(s) / min(s, left), s))
