import numpy as np

from matchcast.llm import cell_dedup, jobs
from matchcast.llm.rows import settled
from matchcast.sources.tables import read_table


def _expected(ids, vectors, cosine=0.95):
    """(n_links, component, kept) by the whole matrix of cosines."""
    unit = np.array([np.asarray(v, float) / np.linalg.norm(np.asarray(v, float)) for v in vectors])
    links = unit @ unit.T >= cosine
    np.fill_diagonal(links, False)
    label = np.array(ids)
    while True:
        low = np.minimum(label, np.where(links, label[None], np.iinfo(np.int64).max).min(1))
        if (low == label).all():
            return {i: (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, links.sum(1), label, strict=True)}
        label = low


def _found(frame):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in frame.collect()}


def test_links_match_the_whole_matrix(spark, folder):
    rows = [r for r in read_table(spark, folder, "embeddings").collect() if r["embedding"] and any(r["embedding"])]
    ids, vectors = [r["vec_id"] for r in rows], [np.asarray(r["embedding"], float) for r in rows]
    assert _found(jobs.near_duplicate_vectors(spark, folder)).items() >= _expected(ids, vectors).items()
    # The table holds no near copies, so the test makes some, on both sides of the threshold.
    random = np.random.default_rng(4)
    ids += [max(ids) + 1 + k for k in range(200)]
    vectors += [v + random.normal(size=len(v)) * np.linalg.norm(v) * 0.04 for v in vectors[:40] for _ in range(5)]
    want = _expected(ids, vectors)
    assert 0 < sum(n for n, _, _ in want.values()) < 40 * 6 * 5
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>")
    assert _found(cell_dedup.near_duplicate_vectors(frame)) == want


def test_many_cells_and_blocks_miss_no_link(spark, monkeypatch):
    random = np.random.default_rng(3)
    centres = random.normal(size=(60, 12))
    points = np.concatenate([centres[i % 60] + random.normal(size=12) * 0.25 for i in range(1500)]).reshape(-1, 12)
    monkeypatch.setattr(cell_dedup, "CELL_SIZE", 40)
    monkeypatch.setattr(cell_dedup, "BLOCK", 15)
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    assert _found(cell_dedup.near_duplicate_vectors(frame)) == _expected(list(range(1500)), points)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1.0, 0.0]), (8, [2.0, 0.0]),
            (9, [1.0, 0.0]), (10, [1.0, 0.0, 0.0]), (11, [1e-200, 0.0]), (12, [1e200, -0.0]), (None, [1.0, 0.0])]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<double>, cell string, first string")
    got = _found(cell_dedup.near_duplicate_vectors(frame))
    assert got == {i: (4, 7, i == 7) if i in (7, 8, 9, 11, 12) else (0, i, True) for i in range(1, 13)}
    assert cell_dedup.near_duplicate_vectors(frame.limit(0)).isEmpty()


def test_vectors_are_not_copied_for_their_comparisons(spark, monkeypatch):
    random = np.random.default_rng(5)
    monkeypatch.setattr(cell_dedup, "CELL_SIZE", 20)
    monkeypatch.setattr(cell_dedup, "PACK", 50)
    written = []
    monkeypatch.setattr(cell_dedup, "settled", lambda frame: written.append(settled(frame)) or written[-1])
    # Spread evenly, so that no bound keeps cells apart.
    frame = spark.createDataFrame([(i, random.normal(size=64).tolist()) for i in range(1000)], "vec_id long, embedding array<double>")
    assert cell_dedup.near_duplicate_vectors(frame).count() == 1000
    packs = next(f for f in written if "vectors" in f.columns)
    assert packs.selectExpr("sum(length(vectors))").first()[0] == 1000 * 64 * 8
