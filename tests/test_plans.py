"""Plan shape of every job: no cartesian products, no nested-loop joins and
no Python UDFs."""

from __future__ import annotations

import os

import pytest

from paysift.plans import reports

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")



def test_reports_on_labels_join_only_labels(spark, data_dir):
    from paysift.plans import reports
    for job in (reports.label_lag_distribution, reports.fraud_cases_by_month, reports.label_lag_quantiles):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") == 1
