"""Tests that the pure Spark SQL scans have no Python evaluation or cross joins in any query plan."""

import re

import pytest

from planremit.llm import frames, queries
from tests.support import sample_dir


@pytest.mark.parametrize(
    "report",
    [queries.benchmark_overlap, queries.secret_findings, queries.license_notices],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys, report):
    materialize = frames.materialize

    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(frames, "materialize", explain_and_materialize)
    report(spark, sample_dir("sf0.001")).explain()
    plans = capsys.readouterr().out
    assert "documents.parquet" in plans
    assert not re.findall(
        r"EvalPython|InArrow|InPandas|RDD|Cartesian|NestedLoop", plans
    )
