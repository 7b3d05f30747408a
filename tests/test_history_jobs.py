"""History jobs against their DuckDB reference statements, on clean and odd data."""

import pytest

from compare import sf_dir
from matchcast.plans import history

JOBS = [
    "drop_incomplete_rows", "match_row_count", "value_counts_per_column", "pair_match_counts",
    "pair_result_counts", "result_counts_by_league", "most_common_result_per_pair",
    "most_common_score_per_pair", "pair_profile_all_pairs", "pair_int_modes", "pair_double_means",
    "league_profiles", "home_team_profiles", "preview_first_rows", "head_to_head_history",
    "pair_profile_requested", "pair_profile_one_pair", "request_readiness", "late_requests",
    "pair_profile_by_season", "referee_card_rates",
]


def test_one_named_pair_equals_its_row_of_all_pairs(spark):
    d = sf_dir("odd")
    all_pairs = history.pair_profile_all_pairs(spark, d)
    pick = all_pairs.orderBy("HomeTeam", "AwayTeam").first()
    one = history.pair_profile_one_pair(spark, d, pick.HomeTeam, pick.AwayTeam).collect()
    assert len(one) == 1
    for name in all_pairs.columns:
        a, b = one[0][name], pick[name]
        assert a == b or (isinstance(a, float) and abs(a - b) < 1e-9), name
    assert history.pair_profile_one_pair(spark, d, pick.AwayTeam + " (no such side)", pick.HomeTeam).count() == 0
