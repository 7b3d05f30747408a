"""Jobs started from the command line with settings of their own."""

import pytest

from compare import sf_dir
from matchcast import __main__ as command
from matchcast.plans import forecasting, history, modeling


def test_a_named_pair_is_forecast_with_a_named_model(spark, scratch):
    folder = sf_dir("sf0.001")
    modeling.train_result_model(spark, folder, "Nightly 2", scratch)
    pair = history.pair_match_counts(spark, folder).orderBy("HomeTeam", "AwayTeam").first()
    command.main([
        "forecast_single_pair", folder, "--out", f"{scratch}/out", "--set", f"home={pair['HomeTeam']}",
        "--set", f"away={pair['AwayTeam']}", "--set", "model_name=Nightly 2", "--set", f"models_root={scratch}"])
    expected = forecasting.forecast_single_pair(
        spark, folder, pair["HomeTeam"], pair["AwayTeam"], "Nightly 2", scratch)
    assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == sorted(expected.collect())


def test_settings_that_a_job_does_not_take_are_refused():
    with pytest.raises(SystemExit, match="no such setting: pair"):
        command.main(["forecast_single_pair", "/nowhere", "--set", "pair=A"])
