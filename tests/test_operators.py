"""Operators on small hand-made match rows, including odd ones: ties, names
with apostrophes, ordered pairs, pairs without history, NaN and nulls."""

import contextlib
import io
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from matchcast import schema as S
from matchcast.operators import clean
from matchcast.operators import profiles as P
from matchcast.plans.history import profiles_for_pairs

# Made-up meetings: (home, away, FTHG, FTAG, HTR, B365H, FTR).
MEETINGS = [
    ("Ash", "Birch", 2, 1, "H", 1.5, "H"),
    ("Ash", "Birch", 2, 0, "H", 2.0, "H"),
    ("Ash", "Birch", 0, 1, "A", 2.5, "A"),
    ("Ash", "Birch", 1, 0, "D", 3.0, "H"),
    ("Birch", "Ash", 5, 5, "D", 9.0, "D"),
    ("King's Oak", "Ash", 1, 0, "D", 4.0, "H"),
]


def match_rows(spark, meetings=MEETINGS, extra=()):
    cols = ["Div", "Date", "HomeTeam", "AwayTeam"] + S.INT_COLUMNS + S.DOUBLE_COLUMNS + ["FTR", "HTR"]
    rows = []
    for home, away, fthg, ftag, htr, b365h, ftr in list(meetings) + list(extra):
        values = {n: 1 for n in S.INT_COLUMNS}
        values.update({n: 2.0 for n in S.DOUBLE_COLUMNS})
        values.update(FTHG=fthg, FTAG=ftag, B365H=b365h)
        rows.append(Row(**{"Div": "L1", "Date": None, "HomeTeam": home, "AwayTeam": away,
                           **{n: values[n] for n in S.INT_COLUMNS + S.DOUBLE_COLUMNS}, "FTR": ftr, "HTR": htr}))
    schema = ", ".join(
        [f"`{n}` {'date' if n == 'Date' else 'string'}" for n in ["Div", "Date", "HomeTeam", "AwayTeam"]]
        + [f"`{n}` int" for n in S.INT_COLUMNS] + [f"`{n}` double" for n in S.DOUBLE_COLUMNS]
        + ["FTR string", "HTR string"])
    return spark.createDataFrame([tuple(r[n] for n in cols) for r in rows], schema)


def test_pair_profiles_ties_order_and_quotes(spark):
    prof = {(r.HomeTeam, r.AwayTeam): r for r in P.pair_profiles(match_rows(spark)).collect()}
    ash_birch = prof[("Ash", "Birch")]
    assert (ash_birch.FTHG, ash_birch.FTAG, ash_birch.HTR, ash_birch.B365H) == (2, 0, "H", 2.25)
    birch_ash = prof[("Birch", "Ash")]
    assert (birch_ash.FTHG, birch_ash.FTAG, birch_ash.HTR, birch_ash.B365H) == (5, 5, "D", 9.0)
    oak = prof[("King's Oak", "Ash")]
    assert (oak.FTHG, oak.FTAG, oak.HTR, oak.B365H) == (1, 0, "D", 4.0)
    assert ("Ash", "King's Oak") not in prof
    assert P.pair_profiles(match_rows(spark)).columns == S.PAIR + S.INT_COLUMNS + S.DOUBLE_COLUMNS + ["Div", "HTR"]


def test_requested_pairs_without_history_get_nulls(spark):
    pairs = spark.createDataFrame([("Ash", "King's Oak"), ("King's Oak", "Ash"), ("Ash", None)],
                                  "HomeTeam string, AwayTeam string")
    out = {(r.HomeTeam, r.AwayTeam): r for r in profiles_for_pairs(match_rows(spark), pairs).collect()}
    assert out[("Ash", "King's Oak")].history_rows == 0 and out[("Ash", "King's Oak")].FTHG is None
    assert out[("Ash", None)].history_rows == 0
    assert out[("King's Oak", "Ash")].history_rows == 1


def test_head_to_head_is_ordered_and_once_per_row(spark):
    history = match_rows(spark)
    pairs = spark.createDataFrame([("King's Oak", "Ash"), ("King's Oak", "Ash"), ("Birch", "Ash")],
                                  "HomeTeam string, AwayTeam string")
    rows = P.head_to_head(history, pairs).collect()
    assert sorted((r.HomeTeam, r.AwayTeam) for r in rows) == [("Birch", "Ash"), ("King's Oak", "Ash")]


def test_most_common_result_ties_to_smallest(spark):
    tied = [("X", "Y", 1, 1, "D", 2.0, "D"), ("X", "Y", 2, 1, "H", 2.0, "H"), ("X", "Y", 0, 1, "A", 2.0, "A")]
    out = P.most_common_result_per_pair(match_rows(spark, tied)).collect()
    assert [(r.FTR, r.n, r.matches) for r in out] == [("A", 1, 3)]
    score = P.most_common_score_per_pair(match_rows(spark, tied)).collect()
    assert [(r.FTHG, r.FTAG, r.n) for r in score] == [(0, 1, 1)]


def test_complete_rows_drop_null_and_nan(spark):
    rows = match_rows(spark)
    odd = rows.limit(2).withColumn("B365H", rows.B365H * float("nan"))
    nulls = rows.limit(1).withColumn("HTR", F.lit(None).cast("string"))
    combined = rows.unionByName(odd).unionByName(nulls)
    assert clean.complete_rows(combined).count() == len(MEETINGS)


def test_drop_incomplete_and_bad_columns(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (1.0, ""), (None, "c")], "`a>2.5` double, s string")
    kept = clean.drop_incomplete(df, ["a>2.5", "s"], doubles=["a>2.5"]).collect()
    assert [(r[0], r[1]) for r in kept] == [(1.0, "")]
    bad = df.select(clean.bad_columns(["a>2.5", "s"], doubles=["a>2.5"]).alias("b")).collect()
    assert [r.b for r in bad] == [["a>2.5"], [], ["a>2.5"]]


def test_value_counts_keep_null_as_a_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, None)], "x int, s string")
    got = sorted(((r.column_name, r.value, r.n) for r in P.value_counts(df, ["x", "s"]).collect()), key=repr)
    assert got == sorted([("x", "1", 2), ("x", None, 1), ("s", "a", 1), ("s", None, 2)], key=repr)


def test_cast_columns_truncate_and_nan(spark):
    df = spark.createDataFrame([(" 3 ", "-0.25", "NaN", "x"), ("1e2", "+4", ".5", "y")], "FTHG string, BbAHh string, B365H string, Div string")
    out = clean.cast_columns(df, ints=["FTHG", "BbAHh"], doubles=["B365H"]).collect()
    assert (out[0].FTHG, out[0].BbAHh, math.isnan(out[0].B365H), out[0].Div) == (3, 0, True, "x")
    assert (out[1].FTHG, out[1].BbAHh, out[1].B365H) == (None, 4, 0.5)
    with pytest.raises(ValueError):
        clean.cast_columns(df, ints=["nope"], doubles=[])


def test_hot_pair_profile_equals_brute_force(spark):
    """One pair holds a third of all rows; the profile must still be exact and
    the plan must combine rows map-side before the shuffle."""
    base = match_rows(spark)
    hot = [("Ash", "Birch", i % 4, (i * 7) % 3, "HDA"[i % 3], 1.0 + (i % 5) / 4, "H") for i in range(300)]
    cold = [(f"T{i}", f"U{i % 7}", i % 3, i % 2, "DAH"[i % 3], 2.0 + (i % 3) / 8, "A") for i in range(600)]
    df = base.unionByName(match_rows(spark, hot + cold, ())).repartition(7)
    prof = P.pair_profiles(df)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        prof.explain()
    assert "partial_mode" in out.getvalue() and "partial_avg" in out.getvalue()
    got = {(r.HomeTeam, r.AwayTeam): r for r in prof.collect()}
    pdf = df.toPandas()
    for (home, away), grp in pdf.groupby(["HomeTeam", "AwayTeam"]):
        row = got[(home, away)]
        for col in ("FTHG", "FTAG", "HTR"):
            counts = grp[col].value_counts()
            assert row[col] == min(v for v, n in counts.items() if n == counts.max())
        assert abs(row.B365H - grp.B365H.mean()) < 1e-9
