"""Match table and pair profiles that follow season files as they arrive."""

import datetime

import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from matchcast import schema as S
from matchcast.operators import profiles as P
from matchcast.plans import ingest, refresh, stored_profiles
from matchcast.sources import tables
from matchcast.sources.parted import PartedTable

RAW = {new: old for old, new in S.OVER_UNDER_RENAMES.items()}


def _row(home, goals, day="01/09/20", **others):
    """A made-up season line."""
    values = dict.fromkeys(S.INT_COLUMNS, "1") | dict.fromkeys(S.DOUBLE_COLUMNS, "2.5")
    values |= {"FTHG": str(goals), "Div": "L1", "HomeTeam": home, "AwayTeam": "Away FC", "FTR": "H", "HTR": "D", "BbAHh": "-0.75"}
    return ",".join([day, *[(values | others)[n] for n in S.CLEAN_COLUMNS]])


def _lines(spark, files):
    """Season lines of files given as (path, day of September 2021 on which it was issued, rows)."""
    header = ",".join(["Date", *[RAW.get(n, n) for n in S.CLEAN_COLUMNS]])
    return spark.createDataFrame(
        [(path, datetime.datetime(2021, 9, day), i + 1, line)
         for path, day, rows in files for i, line in enumerate([header, *rows])],
        "file_path string, modified_at timestamp, line_no int, line string")


def _goals(spark, path):
    return {(r.HomeTeam, str(r.Date)): r.FTHG for r in refresh.read_matches(spark, path).collect()}


FIRST = [("a.csv", 1, [_row("Oak", 1), _row("Elm", 1), _row("Ash", 1, "02/09/2020"), _row("Yew", 1, "31/02/20")])]
SECOND = [
    ("b.csv", 3, [_row("Oak", 3), _row("Elm", "")]),  # corrects Oak, reports Elm incompletely, leaves Ash out
    ("c.csv", 2, [_row("Oak", 2), _row("Fir", 2, "05/10/21")]),  # older than b.csv
    ("d.csv", 3, [_row("Oak", 4)]), ("notes.txt", 9, [_row("Oak", 9)])]
WANT = {("Oak", "2020-09-01"): 4, ("Elm", "2020-09-01"): 1, ("Ash", "2020-09-02"): 1, ("Fir", "2021-10-05"): 2}


def test_a_later_issue_counts_even_if_it_comes_first(spark, scratch):
    for files in (SECOND, FIRST):
        refresh.refresh_matches(_lines(spark, files), f"{scratch}/t")
    assert _goals(spark, f"{scratch}/t") == WANT


def test_known_files_are_not_read_again(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    assert refresh.refresh_matches(_lines(spark, FIRST), path) == 1
    seen = []
    parse = refresh.dated_rows
    monkeypatch.setattr(refresh, "dated_rows", lambda lines, *a: seen.append(
        {r[0] for r in lines.select("file_path").distinct().collect()}) or parse(lines, *a))
    assert refresh.refresh_matches(_lines(spark, FIRST), path) == 1  # no new version
    refresh.refresh_matches(_lines(spark, FIRST + SECOND), path)
    assert seen == [{"b.csv", "c.csv", "d.csv"}]
    folders = PartedTable(spark, path).manifests()
    assert _goals(spark, path) == WANT and len(folders) == 2


def test_a_failed_run_leaves_the_table_usable(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    refresh.refresh_matches(_lines(spark, FIRST), path)
    before = _goals(spark, path)
    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("made up for the test")
        broken.setattr(PartedTable, "commit", fail)
        with pytest.raises(OSError):
            refresh.refresh_matches(_lines(spark, SECOND), path)
    assert _goals(spark, path) == before
    refresh.refresh_matches(_lines(spark, SECOND), path)
    assert _goals(spark, path) == WANT


def test_two_runs_at_once_do_not_lose_one(spark, scratch):
    table = PartedTable(spark, f"{scratch}/t")
    assert table.commit({"files": "x"}, after=0) == 1
    with pytest.raises(RuntimeError):
        table.commit({"files": "y"}, after=0)
    assert table.latest() == (1, {"files": "x"})


def test_quarter_handicaps_on_request(spark, scratch):
    lines = _lines(spark, FIRST)
    refresh.refresh_matches(lines, f"{scratch}/q", quarter_handicap=True)
    assert {r.BbAHh for r in refresh.read_matches(spark, f"{scratch}/q").collect()} == {-0.75}
    with pytest.raises(ValueError):
        refresh.refresh_matches(_lines(spark, SECOND), f"{scratch}/q")
    cut, kept = (ingest.clean_rows(lines, quarter_handicap=q) for q in (False, True))
    assert {r.BbAHh for r in cut.collect()} == {0} and {r.BbAHh for r in kept.collect()} == {-0.75}
    assert cut.columns == kept.columns


def _rows(df):
    return {(r.HomeTeam, r.AwayTeam): tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_an_update_stores_only_figures_that_changed(spark, scratch, monkeypatch):
    matches, path = f"{scratch}/matches", f"{scratch}/profiles"
    stored = PartedTable(spark, path)
    places = lambda: {place for name, place in stored.latest()[1].items() if name != stored_profiles.TAKEN_IN}
    refresh.refresh_matches(_lines(spark, FIRST), matches)
    stored_profiles.update_profiles(spark, matches, path)
    first = places()
    refresh.refresh_matches(_lines(spark, SECOND), matches)
    assert {r.HomeTeam for r in stored_profiles.update_profiles(spark, matches, path).collect()} == {"Oak", "Fir"}
    figures = stored.read(sorted(places() - first)).collect()
    assert first < places() and {r.HomeTeam for r in figures} == {"Oak", "Fir"}
    assert {(r.value, r.n) for r in figures if r.HomeTeam == "Oak"} == {("1", -1), ("4", 1)}

    monkeypatch.setattr(stored_profiles, "MOST_SETS", 2)
    refresh.refresh_matches(_lines(spark, [("e.csv", 5, [_row("Elm", 5), _row("Oak", 4, "03/10/21")])]), matches)
    stored_profiles.update_profiles(spark, matches, path)
    assert len(places()) == 1
    whole = P.pair_profiles(refresh.read_matches(spark, matches), with_count="matches")
    assert _rows(stored_profiles.read_profiles(spark, path)) == _rows(whole)


def test_first_files_without_a_complete_row(spark, scratch):
    matches, path = f"{scratch}/matches", f"{scratch}/profiles"
    refresh.refresh_matches(_lines(spark, [("y.csv", 1, [_row("Yew", 1, "31/02/20")])]), matches)
    assert _goals(spark, matches) == {} and stored_profiles.update_profiles(spark, matches, path).isEmpty()
    refresh.refresh_matches(_lines(spark, FIRST), matches)
    assert {r.HomeTeam for r in stored_profiles.update_profiles(spark, matches, path).collect()} == {"Oak", "Elm", "Ash"}


def test_tables_and_profiles_equal_a_rebuild(spark, scratch):
    d = sf_dir("sf0.001")
    changed = _rows(stored_profiles.refresh_pair_profiles(spark, d, scratch))
    before = f"{scratch}/before"
    refresh.refresh_matches(tables.season_lines(spark, d), before)
    old, new = refresh.read_matches(spark, before), refresh.read_matches(spark, f"{scratch}/matches")
    # Of all complete dated rows of both tables, the last issue of each match.
    lines = tables.season_lines(spark, d).unionByName(tables.reissued_lines(spark, d))
    known = refresh.dated_rows(lines).toPandas().sort_values(["modified_at", "file_path", "line_no"])
    last = known.drop_duplicates(refresh.MATCH, keep="last")
    key = lambda r: tuple(r[n] for n in [S.DATE, *S.CLEAN_COLUMNS])
    assert sorted(map(key, new.collect()), key=repr) == sorted(map(key, last.to_dict("records")), key=repr)

    whole = _rows(P.pair_profiles(new, with_count="matches"))
    stored = _rows(stored_profiles.read_profiles(spark, f"{scratch}/profiles"))
    assert stored == whole
    differing = new.exceptAll(old).groupBy(*S.PAIR).agg(F.count(F.lit(1)).alias("n")).collect()
    had = {(r[0], r[1]) for r in old.select(*S.PAIR).distinct().collect()}
    assert {p: (r[2], r[4]) for p, r in changed.items()} == {(r[0], r[1]): ((r[0], r[1]) not in had, r.n) for r in differing}
    assert all((r[:2] + (r[3],) + r[5:]) == whole[p] for p, r in changed.items()) and changed
    # Nothing new: no pair changed.
    assert stored_profiles.update_profiles(spark, f"{scratch}/matches", f"{scratch}/profiles").isEmpty()
