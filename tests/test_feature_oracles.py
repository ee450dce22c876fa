"""Every feature job equals its DuckDB statement on the sf0.01 tables and on the odd tables."""

import os

import pytest

from monthwise.plans import queries
from monthwise.plans.sql import statement
from tests.compare import assert_same_rows
from tests.conftest import data_root

FEATURE_JOBS = [
    "traffic_row_features",
    "subscriber_tenure_days",
    "handset_age_days",
    "profile_token_summary",
    "roaming_month_summary",
    "subscriber_enrichment",
    "bundle_attributes_per_line",
    "account_month_rollup",
    "account_prev_month_rollup",
    "line_prev_month_label_penalty",
    "line_two_month_label",
    "acquisition_type_pivot",
    "acquisition_type_pivot_prev_month",
    "month_on_month_deltas",
    "account_size_change_prev_label_rate",
    "feature_table_build",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", FEATURE_JOBS)
def test_feature_job_matches_sql(spark, job, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(getattr(queries, job)(spark, data_dir), data_dir, statement(job))
