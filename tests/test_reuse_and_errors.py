"""Tables and models that later runs use again, and calls that must fail or give null."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from matchcast.plans import forecasting, history, ingest, modeling
from matchcast.sources import parquet, season_files, tables

TRAIN_ELSEWHERE = """
import sys
from pyspark.sql import SparkSession
from matchcast.plans.modeling import train_result_model
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8").getOrCreate())
train_result_model(spark, sys.argv[1], "Nightly 1", sys.argv[2])
"""


def test_match_table_is_built_once_per_folder(spark, monkeypatch):
    folder = sf_dir("sf0.001")
    first = ingest.materialize_match_table(spark, folder)
    monkeypatch.setattr(ingest, "season_lines", lambda *_: pytest.fail("read the season lines again"))
    second = ingest.materialize_match_table(spark, folder)
    assert sorted(first.inputFiles()) == sorted(second.inputFiles())
    assert first.count() > 0


def test_forecasts_use_a_model_that_another_process_saved(spark, scratch, monkeypatch):
    folder = sf_dir("sf0.001")
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", TRAIN_ELSEWHERE, folder, scratch], check=True, cwd=home, timeout=300)
    monkeypatch.setattr(modeling, "train_result_model", lambda *_: pytest.fail("trained a model"))
    got = forecasting.forecast_requested_pairs(spark, folder, "Nightly 1", scratch)
    assert got.where("p_H IS NOT NULL").count() > 0
    assert forecasting.forecast_single_pair(spark, folder, model_name="Nightly 1", models_root=scratch).count() == 3
    with pytest.raises(Exception, match="No such model|does not exist|PATH_NOT_FOUND"):
        forecasting.outcome_probabilities_all_pairs(spark, folder, "No such model", scratch)


def test_half_a_pair_is_an_error(spark):
    for job in (history.pair_profile_one_pair, forecasting.forecast_single_pair):
        with pytest.raises(ValueError, match="both"):
            job(spark, sf_dir("sf0.001"), home="Polvovik Town")


def test_existing_quarantine_stops_the_ingest_before_any_write(spark, scratch):
    path = f"{scratch}/matches"
    spark.range(1).write.parquet(ingest.quarantine_path_for(path))
    with pytest.raises(FileExistsError):
        ingest.quarantine_incomplete_lines(spark, sf_dir("sf0.001"), path)
    assert parquet.read_if_present(spark, path) is None


def test_doubled_quotes_are_unquoted(spark):
    lines = spark.createDataFrame([('"x ""y"" z",2,"a, b"',)], "line string")
    assert season_files.with_csv_fields(lines, "line", 3).first()["fields"] == ['x "y" z', "2", "a, b"]


def test_accuracy_of_no_rows_is_null(spark, monkeypatch):
    none = modeling.split_rows(spark, sf_dir("sf0.001")).where(F.lit(False))
    monkeypatch.setattr(modeling, "split_rows", lambda *_: none)
    for job in (modeling.majority_baseline_accuracy, modeling.pair_mode_baseline_accuracy):
        assert job(spark, "").first()["accuracy"] is None


def test_cast_columns_keep_the_renamed_values(spark):
    folder = sf_dir("sf0.001")
    text = ingest.rename_over_under_columns(spark, folder)
    typed = ingest.cast_match_columns(spark, folder)
    cells = season_files.scan_cells(tables.season_lines(spark, folder))
    total = lambda frame, name: frame.select(F.sum(F.expr(f"try_cast(trim({name}) AS double)"))).first()[0]
    for old, new in (("BbMx>2.5", "BbMxgt25"), ("BbAv<2.5", "BbAvlt25")):
        want = total(cells.where((F.col("column_name") == old) & (F.lower(F.trim("value")) != "nan")), "value")
        assert total(text.where(F.lower(F.trim(new)) != "nan"), new) == pytest.approx(want)
        assert total(typed.where(~F.isnan(new)), new) == pytest.approx(want)
