"""Streaming jobs on landing folders the tests fill batch by batch."""

import os

from pyspark.sql import functions as F

from compare import sf_dir
from matchcast import schema as S
from matchcast.plans.forecasting import forecast_requests
from matchcast.plans.history import complete_history
from matchcast.plans.modeling import result_model
from matchcast.sources import tables
from matchcast.streaming import history as SH
from matchcast.streaming import requests as SR
from matchcast.streaming.sinks import latest_snapshot


def _land(df, landing, name):
    df.write.parquet(os.path.join(landing, name))


def test_result_counts_resume_after_stop(spark, scratch):
    hist = tables.match_history(spark, sf_dir("sf0.001"))
    halves = hist.withColumn("h", F.pmod(F.xxhash64(*hist.columns), F.lit(2)))
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    _land(halves.where("h = 0").drop("h"), landing, "a")
    SH.run_result_counts(SH.read_match_stream(spark, landing, hist.schema), out, ckpt).awaitTermination()
    first = {(r.Div, r.FTR): r.n for r in latest_snapshot(spark, out).collect()}
    _land(halves.where("h = 1").drop("h"), landing, "b")
    SH.run_result_counts(SH.read_match_stream(spark, landing, hist.schema), out, ckpt).awaitTermination()
    final = {(r.Div, r.FTR): r.n for r in latest_snapshot(spark, out).collect()}
    want = {(r.Div, r.FTR): r["count"] for r in hist.groupBy("Div", "FTR").count().collect()}
    assert final == want
    assert sum(first.values()) < sum(final.values()) == hist.count()


def test_request_stream_forecasts_each_id_once(spark, scratch):
    d = sf_dir("sf0.001")
    model = result_model(spark, d)
    pairs = SR.scored_pairs(model, complete_history(spark, d))
    reqs = tables.fixture_requests(spark, d)
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    _land(reqs, landing, "a")
    SR.run_forecasts(SR.read_request_stream(spark, landing, reqs.schema), pairs, out, ckpt).awaitTermination()
    # The same deliveries arrive again: none may be forecast twice.
    _land(reqs, landing, "b")
    SR.run_forecasts(SR.read_request_stream(spark, landing, reqs.schema), pairs, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("request_id").distinct().count() == reqs.select("request_id").distinct().count()
    batch = forecast_requests(model, complete_history(spark, d), reqs)
    key = lambda r: (r.request_id, r.history_rows, None if r.p_H is None else round(r.p_H, 9))
    assert sorted(map(key, got.collect())) == sorted(map(key, batch.collect()))


def test_ingest_stream_of_csv_files(spark, scratch):
    from matchcast.sources.season_files import stream_season_folder
    from matchcast.streaming import ingest as SI

    # Made-up season rows for the test; one team name holds a comma.
    raw = {new: old for old, new in S.OVER_UNDER_RENAMES.items()}
    header = ",".join(["Date"] + [raw.get(n, n) for n in S.CLEAN_COLUMNS])

    def row(home, goals):
        values = {n: "1" for n in S.INT_COLUMNS}
        values.update({n: "2.5" for n in S.DOUBLE_COLUMNS})
        values.update(FTHG=str(goals), Div="L1", HomeTeam=home, AwayTeam="Away FC", FTR="H", HTR="D")
        return ",".join(["01/09/20"] + [f'"{values[n]}"' if "," in values[n] else values[n] for n in S.CLEAN_COLUMNS])

    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    os.makedirs(os.path.join(landing, "2020"))
    with open(os.path.join(landing, "2020", "L1.csv"), "w") as fh:
        fh.write("\n".join([header, row("Oak, United", 2), row("Elm", 3), ""]))
    SI.run_ingest(stream_season_folder(spark, landing), out, ckpt).awaitTermination()
    with open(os.path.join(landing, "2020", "L1-b.csv"), "w") as fh:
        fh.write("\n".join([header, row("Ash", 1), ",".join([""] * 55)]))
    with open(os.path.join(landing, "notes.txt"), "w") as fh:
        fh.write("not a season file\n")
    SI.run_ingest(stream_season_folder(spark, landing), out, ckpt).awaitTermination()
    got = sorted((r.HomeTeam, r.FTHG, r.B365H) for r in SI.read_ingested(spark, out).collect())
    assert got == [("Ash", 1, 2.5), ("Elm", 3, 2.5), ("Oak, United", 2, 2.5)]
