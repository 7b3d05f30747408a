"""Ingest jobs against an independent reading of the season lines with
Python's csv module, plus hand-made files for the edge cases."""

import csv
import datetime
import math
import os

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from compare import assert_same, sf_dir
from matchcast import schema as S
from matchcast.functions.cast import NUMERIC_TEXT
from matchcast.operators.union import union_common_columns
from matchcast.plans import ingest, reference_sql
from matchcast.sources import parquet
from matchcast.sources import season_files as SF

import re

NUM = re.compile(NUMERIC_TEXT)


def _int(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not NUM.match(t):
        return None
    x = int(float(t))
    return x if -2**31 <= x < 2**31 else None


def _double(v):
    if v is None:
        return None
    t = v.strip(" ")
    if t == "NaN":
        return float("nan")
    return float(t) if NUM.match(t) else None


def expected_tables(folder):
    """Brute force: every listed file parsed with Python's csv module."""
    lines = pd.read_parquet(os.path.join(folder, "season_lines.parquet"))
    lines = lines[lines.file_path.str.endswith(".csv")].drop_duplicates(["file_path", "line_no"])
    files = {}
    for path, grp in lines.sort_values(["file_path", "line_no"]).groupby("file_path"):
        rows = grp.to_dict("records")
        header = next(csv.reader([rows[0]["line"]]))
        names = []
        lowered = [h.lower() for h in header]
        for i, h in enumerate(header):
            if h == "":
                names.append(f"_c{i}")
            elif lowered.count(h.lower()) > 1:
                names.append(f"{h}{i}")
            else:
                names.append(h)
        data = []
        for r in rows[1:]:
            if r["line"] == "":
                continue
            cells = next(csv.reader([r["line"]])) if r["line"] else []
            cells = [None if x == "" else x for x in cells][: len(names)]
            cells += [None] * (len(names) - len(cells))
            data.append((r["line_no"], dict(zip(names, cells))))
        files[path] = data
    shared = None
    for path in files:
        hdr = set(next(csv.reader([lines[(lines.file_path == path) & (lines.line_no == 1)].line.iloc[0]])))
        shared = hdr if shared is None else shared & hdr
    return files, shared


def brute_clean(folder):
    files, _ = expected_tables(folder)
    raw = {new: old for old, new in S.OVER_UNDER_RENAMES.items()}
    kept, quarantine, per_file = [], [], {}
    for path, data in files.items():
        k = 0
        for line_no, cells in data:
            row = [_int(cells.get(n)) for n in S.INT_COLUMNS]
            row += [_double(cells.get(raw.get(n, n))) for n in S.DOUBLE_COLUMNS]
            row += [cells.get(n) for n in S.STRING_COLUMNS]
            bad = [n for n, v in zip(S.CLEAN_COLUMNS, row) if v is None or (isinstance(v, float) and math.isnan(v))]
            if bad:
                quarantine.append((path, line_no, tuple(bad)))
            else:
                kept.append(tuple(row))
                k += 1
        per_file[path] = (len(data), k)
    return kept, quarantine, per_file


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 9) if isinstance(v, float) else v) for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_rows_equal_brute_force(spark, folder):
    d = sf_dir(folder)
    kept, quarantine, per_file = brute_clean(d)
    got = ingest.clean_rows(ingest.season_lines(spark, d))
    assert got.columns == S.CLEAN_COLUMNS
    assert sorted(map(_key, got.collect())) == sorted(map(_key, kept))

    q = ingest.quarantined_rows(ingest.season_lines(spark, d)).collect()
    assert sorted((r.file_path, r.line_no, tuple(r.bad_columns)) for r in q) == sorted(quarantine)

    counts = {r.file_path: (r.data_rows, r.kept_rows) for r in ingest.rows_dropped_per_file(spark, d).collect()}
    assert counts == per_file


def test_scan_cells_equal_brute_force(spark):
    d = sf_dir("sf0.001")
    files, _ = expected_tables(d)
    want = sorted((p, ln, n, v if v is not None else "\0") for p, data in files.items() for ln, cells in data for n, v in cells.items())
    got = sorted((r.file_path, r.line_no, r.column_name, r.value if r.value is not None else "\0")
                 for r in ingest.scan_season_cells(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("job", ["list_season_files", "season_header_variants", "duplicate_season_lines"])
def test_listing_matches_reference(spark, job):
    d = sf_dir("odd")
    assert_same(getattr(ingest, job)(spark, d), d, reference_sql(job))


def test_renamed_columns_and_order(spark):
    out = ingest.rename_over_under_columns(spark, sf_dir("sf0.001"))
    assert out.columns == [S.DATE] + S.CLEAN_COLUMNS
    assert dict(out.dtypes) == {n: "string" for n in out.columns}


def test_unparseable_counts(spark):
    d = sf_dir("odd")
    files, _ = expected_tables(d)
    raw = {new: old for old, new in S.OVER_UNDER_RENAMES.items()}
    want = {}
    for n in S.INT_COLUMNS + S.DOUBLE_COLUMNS:
        bad = nan = 0
        for data in files.values():
            for _, cells in data:
                v = cells.get(raw.get(n, n))
                cast = _int(v) if n in S.INT_COLUMNS else _double(v)
                if v is not None and v.strip(" ") != "" and cast is None:
                    bad += 1
                if isinstance(cast, float) and math.isnan(cast):
                    nan += 1
        want[n] = (bad, nan)
    got = {r.column_name: (r.bad, r.nan) for r in ingest.unparseable_value_counts(spark, d).collect()}
    assert got == want


def _lines(spark, files):
    rows = []
    for path, text in files.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((path, datetime.datetime(2024, 1, 1), i + 1, line))
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, line_no int, line string")


def test_hand_made_files(spark):
    lines = _lines(spark, {
        "/in/1.csv": "x,y,,\n1,2,,",
        "/in/a b/c/2.csv": "y,x\n20,10\n\n30",
        "/in/3.CSV": "x,y\n5,5",
        "/in/4.csv.bak": "x,y\n6,6",
    })
    stacked = SF.list_season_files(lines).collect()
    assert sorted(r.path for r in stacked) == ["/in/1.csv", "/in/a b/c/2.csv"]
    from matchcast.operators.union import stack_season_lines
    rows = stack_season_lines(lines).collect()
    assert sorted(((r.x, r.y) for r in rows), key=repr) == sorted([("1", "2"), ("10", "20"), (None, "30")], key=repr)
    assert stack_season_lines(lines).columns == ["file_path", "line_no", "x", "y"]


def test_real_folder_is_read_per_header(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "a b", "c"))
    files = {
        "1.csv": "x,y,,\n1,2,,\n",
        "a b/c/2.csv": "y,x\r\n20,10\r\n",
        "3.CSV": "x,y\n9,9\n",
        "_4.csv": "x,y\n8,8\n",
        "5.csv.bak": "x,y\n7,7\n",
        "a+b %25 c.csv": "x,y\n3,4\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    lines = SF.read_season_folder(spark, folder)
    paths = sorted(r.path for r in SF.list_season_files(lines).collect())
    assert [p.rsplit("landing", 1)[1] for p in paths] == ["/1.csv", "/a b/c/2.csv", "/a+b %25 c.csv"]
    from matchcast.operators.union import stack_season_lines
    assert sorted((r.x, r.y) for r in stack_season_lines(lines).collect()) == [("1", "2"), ("10", "20"), ("3", "4")]


def test_union_common_columns_of_tables(spark):
    a = spark.createDataFrame([("1", "2", "z")], "x string, y string, z string")
    b = spark.createDataFrame([("20", "10"), ("20", "10")], "y string, x string")
    out = union_common_columns([a, b])
    assert out.columns == ["x", "y"]
    assert sorted(map(tuple, out.collect())) == [("1", "2"), ("10", "20"), ("10", "20")]
    assert union_common_columns([a]).columns == a.columns
    with pytest.raises(ValueError):
        union_common_columns([])
    with pytest.raises(ValueError):
        union_common_columns([a, spark.createDataFrame([("q",)], "w string")])


def test_write_refuses_to_overwrite(spark, scratch):
    d = sf_dir("sf0.001")
    path = os.path.join(scratch, "table")
    first = ingest.write_match_parquet(spark, d, path)
    n = first.count()
    with pytest.raises(AnalysisException):
        ingest.write_match_parquet(spark, d, path)
    assert spark.read.parquet(path).count() == n


def test_materialize_builds_once(spark, scratch):
    d = sf_dir("sf0.001")
    path = os.path.join(scratch, "table")
    calls = []

    def build():
        calls.append(1)
        return ingest.clean_rows(ingest.season_lines(spark, d))

    a = parquet.materialize_if_absent(spark, path, build)
    b = parquet.materialize_if_absent(spark, path, build)
    assert calls == [1]
    assert sorted(map(_key, a.collect())) == sorted(map(_key, b.collect()))


def test_quarantine_written_beside_table(spark, scratch):
    d = sf_dir("sf0.001")
    path = os.path.join(scratch, "table")
    out = ingest.quarantine_incomplete_lines(spark, d, path)
    assert os.path.isdir(path) and os.path.isdir(ingest.quarantine_path_for(path))
    kept, quarantine, _ = brute_clean(d)
    assert out.count() == len(quarantine)
    table = spark.read.parquet(path)
    assert table.columns == S.CLEAN_COLUMNS
    assert sorted(map(_key, table.collect())) == sorted(map(_key, kept))
