import pytest

from oracle import assert_same
from sparktab.plans import registry as rg

CASES = [
    (rg.candidate_leaderboard, rg.CANDIDATE_LEADERBOARD_SQL),
    (rg.best_candidate, rg.BEST_CANDIDATE_SQL),
    (rg.algorithm_win_rates, rg.ALGORITHM_WIN_RATES_SQL),
    (rg.register_and_promote, rg.REGISTER_AND_PROMOTE_SQL),
    (rg.model_quality_trend, rg.MODEL_QUALITY_TREND_SQL),
    (rg.incumbent_auc, rg.INCUMBENT_AUC_SQL),
    (rg.promotion_gate, rg.PROMOTION_GATE_SQL),
    (rg.registry_stage_audit, rg.REGISTRY_STAGE_AUDIT_SQL),
    (rg.resolve_serving_model, rg.RESOLVE_SERVING_MODEL_SQL),
    (rg.latest_version_asof, rg.LATEST_VERSION_ASOF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)
