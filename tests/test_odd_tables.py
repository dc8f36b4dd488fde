"""Jobs on the small odd copy of the tables (NULLs, repeated rows and
repeated keys) against their reference SQL."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import DATA
from valuecast.jobs import activity, finance, reports, scores
from valuecast.jobs import reference_sql

ODD = os.path.join(DATA, "odd")
JOBS = {
    "client_lifetime_totals": finance.client_lifetime_totals,
    "high_roller_labels": finance.high_roller_labels,
    "early_life_labels": finance.early_life_labels,
    "client_milestones": finance.client_milestones,
    "first_threshold_crossing": finance.first_threshold_crossing,
    "trailing_bet_features": activity.trailing_bet_features,
    "casino_segment_features": activity.casino_segment_features,
    "parse_session_times": activity.parse_session_times,
    "pr_auc": scores.pr_auc,
    "model_scorecard": scores.model_scorecard,
    "client_table_overlap": reports.client_table_overlap,
    "percentile_band_totals": reports.percentile_band_totals,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, name):
    assert_same(JOBS[name](spark, ODD), duck(ODD, reference_sql.load(name)))


@pytest.mark.parametrize("job", [activity.session_features,
                                 reports.milestone_gap_distribution,
                                 reports.threshold_attainment_curve,
                                 reports.period_net_distribution,
                                 scores.prediction_lead_time,
                                 scores.lead_time_histogram,
                                 scores.prediction_overrides,
                                 activity.aggregation_spec])
def test_odd_tables_run(spark, job):
    job(spark, ODD).collect()
