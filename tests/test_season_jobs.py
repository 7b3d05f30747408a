"""Club names, seasons and model versions, against plain Python over small rows or the smallest tables."""

import datetime
import math
import unicodedata

import pytest

from compare import sf_dir
from matchcast.models import classifier
from matchcast.plans import club_names, forecasting, versions
from matchcast.plans.history import complete_history
from matchcast.sources import tables

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return sf_dir(SMALL)


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_spellings_of_a_club_get_the_one_most_matches_use(spark, scratch):
    # Made-up names for the test.
    composed, apart = "Olympique Polraès", unicodedata.normalize("NFD", "olympique  Polraès ")
    _write(spark, scratch, "match_history", [
        (composed, "Eldriek"), (composed, "ELDRIEK"), (apart, "Eldriek FC"), (None, "Eldriek FC"),
    ], "HomeTeam string, AwayTeam string")
    _write(spark, scratch, "fixture_requests", [
        (1, apart, " eldriek"), (1, apart, " eldriek"), (2, "Nowhere", None),
    ], "request_id long, HomeTeam string, AwayTeam string")
    found = {r["name"]: tuple(r)[1:] for r in club_names.unify_club_names(spark, scratch).collect()}
    assert found == {
        composed: (composed, 2, 0), apart: (composed, 1, 1),
        "Eldriek": ("ELDRIEK", 1, 0), "ELDRIEK": ("ELDRIEK", 1, 0), " eldriek": ("ELDRIEK", 0, 1),
        "Eldriek FC": ("Eldriek FC", 2, 0), "Nowhere": (None, 0, 1),
    }


def test_each_request_is_forecast_by_the_version_it_names(spark, folder, scratch):
    with pytest.raises(ValueError):
        versions.forecast_by_model_version(spark, folder, scratch, strict=True)
    versions.save_versions(spark, folder, scratch)
    found = {r["request_id"]: r for r in versions.forecast_by_model_version(spark, folder, scratch).collect()}
    names = {r["request_id"]: r["model_name"] for r in tables.fixture_requests(spark, folder).collect()}
    assert {key: r["model_name"] for key, r in found.items()} == names
    for name in (classifier.DEFAULT_MODEL_NAME, versions.EARLIER_MODEL_NAME):
        for r in forecasting.forecast_requested_pairs(spark, folder, name, scratch).collect():
            if names[r["request_id"]] == name:
                own = found[r["request_id"]]
                assert own["model_found"] and own["history_rows"] == r["history_rows"]
                assert [own[p] for p in versions.PROBABILITIES] == pytest.approx([r[p] for p in versions.PROBABILITIES])


def test_requests_per_model_name_tell_whether_it_is_saved(spark, folder, scratch):
    asked = {}
    for r in tables.fixture_requests(spark, folder).collect():
        asked.setdefault(r["model_name"], set()).add(r["request_id"])
    found = {r["model_name"]: (r["requests"], r["saved"]) for r in versions.request_model_names(spark, folder).collect()}
    assert found == {name: (len(ids), name == classifier.DEFAULT_MODEL_NAME) for name, ids in asked.items()}
    none = versions.request_model_names(spark, folder, f"{scratch}/empty").collect()
    assert not any(r["saved"] for r in none) and len(none) == len(asked)
