import numpy as np

from matchcast.llm import jobs, subword_classifier
from matchcast.sources.tables import read_table


def test_held_out_documents_are_told_apart(spark, folder):
    larger = folder.replace("sf0.001", "sf0.01")
    scores = jobs.quality_scores(spark, larger)
    marked = scores.join(read_table(spark, larger, "labels").where("quality IS NOT NULL"), "doc_id").where("held_out").toPandas()
    assert scores.count() == read_table(spark, larger, "documents").count()
    assert marked["score"].between(0, 1).all()
    good, poor = (marked.loc[marked["quality"] == q, "score"].to_numpy() for q in (1, 0))
    better = (good[:, None] > poor).mean() + (good[:, None] == poor).mean() / 2
    assert better > 0.9
    assert (marked["predicted"] == marked["quality"]).mean() > 0.9


def test_scores_do_not_depend_on_other_rows(make):
    labelled = make([(i, "good clean prose here" if i % 2 else "xx $$ 123 zz") for i in range(40)], extra=())
    model = subword_classifier.fit(labelled.selectExpr("doc_id", "text", "cast(doc_id % 2 AS int) AS label"))
    rows = [(1, "good prose"), (2, "zz $$ 123"), (3, "good prose " * 100_000), (4, None), (5, "")]
    got = {r["doc_id"]: r["score"] for r in subword_classifier.score(make(rows), model).collect()}
    alone = {r["doc_id"]: r["score"] for row in rows for r in subword_classifier.score(make([row]), model).collect()}
    assert np.allclose([got[i] for i in range(1, 6)], [alone[i] for i in range(1, 6)])
    assert got[1] > 0.5 > got[2] and got[4] == got[5]


def test_odd_and_empty_tables(odd, empty):
    untaught = subword_classifier.fit(empty.selectExpr("doc_id", "text", "0 AS label"))
    scored = subword_classifier.score(odd, untaught)
    assert [r["score"] for r in scored.collect()] == [0.5] * odd.count()
    assert scored.columns == odd.columns
    assert subword_classifier.score(empty, untaught).isEmpty()
