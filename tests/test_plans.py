"""Physical-plan checks: no Python in the row path, and scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from loanscore import jobs
from tests.conftest import data_dir

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")

# Queries whose whole plan is known before running (no fitted model, no store written first).
PLANNED = (
    "table_shapes", "null_profile", "sparse_column_drop", "loan_duration", "prev_application_means",
    "installment_means", "feature_table", "history_coverage", "orphan_references", "installment_key_duplicates",
    "class_balance", "distinct_values", "gender_counts", "grouped_totals", "share_with_other",
    "applications_matching", "application_cap", "align_scores", "align_scores_left", "weighted_blend",
    "hard_prediction_auc", "train_test_split", "cv_fold_assign", "envelope_parse", "ingest_type_counts",
    "payload_field_census", "unwrap_installments", "feature_hash", "compat_feature_hash",
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_the_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not PYTHON_NODES.search(plan), plan


def test_feature_table_scans_only_needed_columns(spark):
    plan = _plan(jobs.feature_table(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 3
    widths = sorted(len(s.split(",")) for s in schemas)
    # application: key, label, credit, annuity; instalments: key + 4 measures; earlier loans: key + 6 measures
    assert widths == [4, 5, 7], schemas


def test_means_pre_aggregate_before_the_shuffle(spark):
    plan = _plan(jobs.installment_means(spark, data_dir("sf0.001")))
    assert "partial_avg" in plan and plan.index("Exchange") > 0
