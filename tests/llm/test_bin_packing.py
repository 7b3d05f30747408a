import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from matchcast.llm import bin_packing, jobs


def _whole(bins):
    """Pieces per document: each must cover it from 0 without gap or overlap."""
    pieces = defaultdict(list)
    for r in bins:
        assert r["used"] == sum(p["length"] for p in r["pieces"]) <= r["capacity"]
        for p in r["pieces"]:
            pieces[p["doc_id"]].append((p["start"], p["length"]))
    return pieces


def test_every_document_is_packed_whole_with_little_room_left(spark, folder, documents):
    bins = jobs.packed_sequences(spark, folder).collect()
    packed = _whole(bins)
    assert packed.keys() == documents.keys()
    for doc, pieces in packed.items():
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == len(documents[doc].encode()) + 1
    assert len({r["bin_id"] for r in bins}) == len(bins)
    assert sum(r["used"] for r in bins) > 0.95 * sum(r["capacity"] for r in bins)
    assert len({r["capacity"] for r in bins}) > 1


def test_small_cases_use_the_cheapest_lengths():
    packed = lambda lengths, sizes=(10, 20): Counter((c, u) for c, u, _ in bin_packing.pack_group(lengths, sizes))
    assert packed([7, 3]) == {(10, 10): 1}
    assert packed([15, 5, 10]) == {(20, 20): 1, (10, 10): 1}
    assert packed([45]) == {(20, 20): 2, (10, 5): 1}
    assert packed([]) == {}


def _cheapest(lengths, sizes):
    """Least total cost over all ways to share out pieces that each fit a bin."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    found = []
    for chosen in range(2 ** len(rest)):
        used = first + sum(n for i, n in enumerate(rest) if chosen >> i & 1)
        if used <= sizes[-1]:
            size = next(s for s in sizes if s >= used)
            found.append(bin_packing.cost(size) + _cheapest([n for i, n in enumerate(rest) if not chosen >> i & 1], sizes))
    return min(found)


def test_total_cost_is_near_the_least_possible():
    draw = random.Random(5)
    sizes = bin_packing.CAPACITIES
    got = least = 0
    for _ in range(60):
        lengths = [int(2 ** draw.uniform(7, 14)) for _ in range(draw.randint(1, 7))]
        own = sum(bin_packing.cost(capacity) for capacity, _, _ in bin_packing.pack_group(lengths, sizes))
        best = _cheapest(lengths, sizes)
        assert best - 1e-6 <= own <= 1.5 * best
        got, least = got + own, least + best
    assert got < 1.05 * least


def test_odd_and_empty_tables(odd, empty):
    bins = bin_packing.pack(odd).collect()
    total = odd.select(F.sum(bin_packing.text_bytes())).first()[0]
    assert sum(r["used"] for r in bins) == total
    assert bin_packing.pack(odd, F.lit(None)).isEmpty()
    assert bin_packing.pack(empty).isEmpty()
