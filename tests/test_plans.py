"""Physical plans: no Python evaluation, pruned scans, pushed filters, single-stage scoring."""

from __future__ import annotations

import re

import pytest

from fraudlens.plans import model_selection as MS
from fraudlens.plans import prediction_reports as PRR
from fraudlens.plans import stream_tables as ST
from fraudlens.plans import transaction_reports as TR

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

QUERIES = [TR.txn_validation, TR.class_balance, TR.content_duplicate_groups, TR.head_rows, TR.capped_split,
           TR.labeled_features_30, TR.fit_scale_divisors, TR.scale_columns, ST.split_tokens,
           PRR.metrics_report, PRR.area_under_roc_scores, PRR.area_under_pr_scores, PRR.roc_area_binned,
           PRR.model_pair_comparison, PRR.review_capacity_report, TR.feature_ranking, MS.alert_reasons, MS.similar_labelled_cases,
           
           ]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_alarm_reasons_need_no_shuffle(spark, sf001):
    plan = _plan(MS.alert_reasons(spark, sf001))
    assert "Exchange" not in plan and "Join" not in plan


def test_feature_ranking_scans_the_counts_once_and_no_transactions_after_them(spark, sf001):
    ranking = TR.feature_ranking(spark, sf001)
    ranking.collect()
    final = _plan(ranking).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "card_txn" not in final, final
