"""Jobs against their reference SQL on the sf0.01 tables."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import sf_dir
from valuecast.jobs import activity, finance, reports, scores
from valuecast.jobs import reference_sql

JOBS = {
    "client_lifetime_totals": finance.client_lifetime_totals,
    "high_roller_labels": finance.high_roller_labels,
    "high_value_threshold": finance.high_value_threshold_report,
    "big_depositor_share": finance.big_depositor_share,
    "trailing_finance_features": finance.trailing_finance_features,
    "recent_finance_features": finance.recent_finance_features,
    "trailing_bet_features": activity.trailing_bet_features,
    "trailing_selection_features": activity.trailing_selection_features,
    "casino_segment_features": activity.casino_segment_features,
    "confusion_matrix": scores.confusion_matrix,
    "binary_metrics": scores.binary_metrics,
    "pr_auc": scores.pr_auc,
    "threshold_sweep": scores.threshold_sweep,
    "true_positive_value": scores.true_positive_value,
    "attribute_value_counts": reports.attribute_value_counts,
    "age_histogram": reports.age_histogram,
    "monthly_deposit_totals": finance.monthly_deposit_totals,
    "player_net_amounts": finance.player_net_amounts,
    "forward_deposit_totals": finance.forward_deposit_totals,
    "client_table_overlap": reports.client_table_overlap,
    "sessions_per_client_histogram": reports.sessions_per_client_histogram,
}


def test_prediction_lead_time_on_larger_tables(spark):
    # The smaller tables hold too few later crossings to exercise it.
    root = sf_dir("0.1")
    ref = duck(root, reference_sql.load("prediction_lead_time"))
    assert len(ref) > 0
    assert_same(scores.prediction_lead_time(spark, root), ref)
    hist = scores.lead_time_histogram(spark, root).toPandas()
    per = hist.groupby(["model", "threshold"]).players.sum().reset_index()
    merged = per.merge(ref, on=["model", "threshold"])
    assert len(merged) == len(ref)
    assert (merged.players_x == merged.players_y).all()
    assert (hist.groupby(["model", "threshold"]).size() == 104).all()
