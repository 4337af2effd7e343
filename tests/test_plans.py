"""Plan checks over every batch job: JVM-only evaluation and pruned scans."""

from __future__ import annotations

import inspect
import re

import pytest

from tally.plans import devices, tags, vacancies, visits

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
# Jobs that train a model or write to a database run actions while being built.
SKIP = {"run_tag_affinity", "run_tag_affinity_fit_error", "run_tag_factors", "run_tag_recommendations",
        "run_browser_month_report"}
JOBS = [(module.__name__.rsplit(".", 1)[-1], name, fn)
        for module in (visits, vacancies, devices, tags)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if name.startswith("run_") and fn.__module__ == module.__name__ and name not in SKIP]


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_is_jvm_only_and_pruned(spark, sf_dir, module, name, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*)", plan):
        assert "_Body" not in schema and "snippet" not in schema and "employer" not in schema


def test_recommendations_use_python_only_for_scoring(spark, sf_dir):
    plan = tags.run_tag_recommendations(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("table,job", [
    ("visit_log", visits.top_countries), ("visit_log", visits.visits_by_country),
    ("visit_log", visits.browser_month_counts), ("visit_log", visits.repeated_visit_lines),
    ("vacancies", vacancies.salary_by_role_and_city), ("vacancies", vacancies.vacancy_current),
    ("device_messages", devices.device_stats_per_device), ("device_messages", devices.device_last_reading),
    ("posts", tags.top_tags),
], ids=lambda v: v if isinstance(v, str) else v.__name__)
def test_statistics_shuffle_once(spark, sf_dir, table, job):
    df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    plan = job(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "partial_" in plan
