"""Near-duplicate embeddings: k-means cells, cosine products of packed vectors, one representative per group."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.components import components
from matchcast.llm.copies import with_first_copy
from matchcast.llm.rows import settled

COSINE = 0.95
#: Vectors per cell aimed at, in one packed row at most, and per side of a matrix product.
CELL_SIZE, PACK, BLOCK = 2000, 8192, 1024
#: Cells at most, and vectors the centres are fitted on at most; neither limits what is compared.
MAX_CELLS, SAMPLE, ROUNDS = 2048, 16_384, 8


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more, and keep one of each linked group.

    Takes rows with an integer vec_id and embedding, an array of numbers.
    Returns per row vec_id, n_links (other vectors linked to it), component_id
    (the smallest vec_id it reaches over links) and kept (vec_id =
    component_id).

    Equal vectors are one from here on. Spherical k-means on a sample gives
    cells; vectors are packed in the order of their cells, thousands to a row.
    Every two packed rows meet where they are read, without a shuffle, so disk
    stays in proportion to the input while the products grow with its square.
    Blocks too far apart to hold a link are skipped; the others are multiplied,
    and links leave a block as counts and groups, not as pairs.

    Vectors that are null, zero, or hold a null or non-finite number link with
    nothing, and none links with one of another length. Repeated rows count as
    copies. Rows without vec_id are left out, as are other columns.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where("vec_id IS NOT NULL")
    sound = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    keyed = rows.select(
        "vec_id", F.when(sound, F.transform("vector", lambda x: x + 0)).alias("vector")  # -0.0 + 0 is 0.0
    ).withColumns({
        "same1": F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.xxhash64("vector")),
        "same2": F.when(F.col("vector").isNull(), 0).otherwise(F.xxhash64(F.lit(1), "vector"))})
    distinct = settled(keyed.where("vector IS NOT NULL").groupBy("same1", "same2").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n_copies"), F.first("vector").alias("vector")).drop("same1", "same2"))
    copies = with_first_copy(keyed.select("vec_id", F.col("vector").isNotNull().alias("sound"), "same1", "same2"), "vec_id")
    found = settled(_linked(distinct, cosine))

    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("label").alias("b")))
    both = links.join(groups, links["vec_id"] == groups["node"], "left").select(
        (-F.col("vec_id")).alias("negated"), "n_links", "component")
    return copies.join(both, -F.col("first") == F.col("negated"), "left").select(
        "vec_id",
        (F.when(F.col("sound"), F.col("n_copies") - 1).otherwise(0) + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.when(F.col("sound"), F.coalesce("component", "first")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _linked(distinct: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, n_links, label) from each block with links: how many, and the smallest id linked there."""
    centres = fit_cells(distinct, min(MAX_CELLS, -(-distinct.count() // CELL_SIZE)))
    kind = distinct.schema["vector"].dataType.simpleString()
    dealt = distinct.mapInPandas(lambda batches: _dealt(batches, centres), f"vec_id long, n_copies long, vector {kind}, cell int")
    number = np.float32 if kind == "array<float>" else np.float64
    packs = settled(dealt.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id").mapInPandas(
        lambda batches: _packed(batches, number), "size int, ids binary, copies binary, vectors binary",
    ).withColumn("pack", F.monotonically_increasing_id()))
    names = ["pack", "ids", "copies", "vectors"]
    left, right = (packs.select("size", *[F.col(n).alias(f"{side}_{n}") for n in names]) for side in ("left", "right"))
    right = right.withColumnRenamed("size", "right_size").hint("shuffle_replicate_nl")
    # Not an equality, by which Spark would gather all packs of one size in one task.
    met = left.join(right, F.expr("left_pack <= right_pack AND size <= right_size AND size >= right_size"))
    return met.mapInPandas(lambda batches: _links(batches, number, cosine), "vec_id long, n_links long, label long")


def fit_cells(vectors: DataFrame, cells: int) -> np.ndarray:
    """Unit centres of spherical k-means over a sample of at most SAMPLE vectors, of their most common length."""
    sample = vectors.select("vec_id", "vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["vector"]
    if not len(sample):
        return np.zeros((0, 0))
    size = sample.map(len).mode()[0]
    points = _unit(np.array([np.asarray(v, float) for v in sample if len(v) == size]))
    centres = points[: max(1, cells)].copy()
    for _ in range(ROUNDS):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = _unit(sums[filled])
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled by their largest part first, so that no square overflows or vanishes."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _dealt(batches: Iterator[pd.DataFrame], centres: np.ndarray) -> Iterator[pd.DataFrame]:
    """Each vector's cell, that of its nearest centre; vectors of another length than the centres have a cell per length."""
    for batch in batches:
        sizes = batch["vector"].map(len).to_numpy()
        cell = len(centres) + sizes
        for i in np.array_split(np.flatnonzero(sizes == centres.shape[1]), max(1, len(batch) // 1000)):
            if len(i):
                cell[i] = (_unit(np.array([np.asarray(v, float) for v in batch["vector"].iloc[i]])) @ centres.T).argmax(1)
        yield batch.assign(cell=cell.astype(np.int32))


def _packed(batches: Iterator[pd.DataFrame], number: type) -> Iterator[pd.DataFrame]:
    """Vectors of one length in rows of PACK at most, as bytes."""
    for batch in batches:
        for size, rows in batch.groupby(batch["vector"].map(len)):
            for start in range(0, len(rows), PACK):
                part = rows.iloc[start : start + PACK]
                yield pd.DataFrame({
                    "size": [size], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                    "copies": [part["n_copies"].to_numpy(np.int64).tobytes()], "vectors": [np.stack(part["vector"]).astype(number).tobytes()]})


def _links(batches: Iterator[pd.DataFrame], number: type, cosine: float) -> Iterator[pd.DataFrame]:
    """Links between the vectors of two packs, or all within one, block by block."""
    for batch in batches:
        for row in batch.itertuples():
            within = row.left_pack == row.right_pack
            left = _blocks(row.left_ids, row.left_copies, row.left_vectors, row.size, number)
            right = left if within else _blocks(row.right_ids, row.right_copies, row.right_vectors, row.size, number)
            for i, a in enumerate(left):
                for j, b in enumerate(right[i:] if within else right):
                    found = _block_links(a, b, within and j == 0, cosine)
                    if found is not None:
                        yield found


class _Block(NamedTuple):
    """Unit vectors with their ids and numbers of copies; all lie within ``radius`` of ``centre``."""

    ids: np.ndarray
    copies: np.ndarray
    unit: np.ndarray
    rough: np.ndarray
    centre: np.ndarray
    radius: float


def _blocks(ids: bytes, copies: bytes, vectors: bytes, size: int, number: type) -> list[_Block]:
    all_ids, all_copies = np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64)
    unit = _unit(np.frombuffer(vectors, number).reshape(-1, size).astype(float))
    out = []
    for start in range(0, len(unit), BLOCK):
        part = slice(start, start + BLOCK)
        centre = unit[part].mean(axis=0)
        out.append(_Block(all_ids[part], all_copies[part], unit[part], unit[part].astype(np.float32), centre,
                          np.linalg.norm(unit[part] - centre, axis=1).max()))
    return out


def _block_links(a: _Block, b: _Block, within: bool, cosine: float) -> pd.DataFrame | None:
    """Links between two blocks, or within one. Single precision finds the rows that can have any, double decides."""
    if np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9:
        return None
    rough = a.rough @ b.rough.T
    if within:
        np.fill_diagonal(rough, -2)
    least = cosine - 1e-6 * (a.unit.shape[1] + 2)  # more than single precision can be wrong by
    if rough.max() < least:
        return None
    possible = rough >= least
    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    links = a.unit[rows] @ b.unit[columns].T >= cosine
    if within:
        links &= rows[:, None] != columns
    counts = np.concatenate([links @ b.copies[columns], np.zeros(len(columns), np.int64) if within else a.copies[rows] @ links])
    ids = np.concatenate([a.ids[rows], b.ids[columns]])
    one, two = np.nonzero(links)
    two, label = two + len(rows), ids.copy()
    while True:  # the smallest id spreads through each linked group
        before = label.copy()
        np.minimum.at(label, one, label[two])
        np.minimum.at(label, two, label[one])
        if (before == label).all():
            break
    linked = np.concatenate([links.any(axis=1), links.any(axis=0)])
    return pd.DataFrame({"vec_id": ids[linked], "n_links": counts[linked], "label": label[linked]})
