"""Visit-log jobs: DuckDB cross-checks on the sample tables and hand-built edge cases."""

from __future__ import annotations

import os

import pytest
from tally.plans import sql_text
from tally.plans import visits as V

from helpers import duckdb_rows, spark_rows

CHECKED = [
    ("top_countries", V.top_countries, True),
    ("visits_by_country", V.visits_by_country, False),
    ("visit_log_parse", V.visit_log_parse, False),
    ("malformed_visit_lines", V.malformed_visit_lines, False),
    ("visit_enrichment", V.visit_enrichment, False),
    ("browser_labels", V.browser_labels, False),
    ("browser_month_counts", V.browser_month_counts, False),
    ("browser_year_month_counts", V.browser_year_month_counts, False),
    ("visits_by_month", V.visits_by_month, False),
    ("visits_by_browser", V.visits_by_browser, False),
    ("unknown_user_agents", V.unknown_user_agents, False),
    ("repeated_visit_lines", V.repeated_visit_lines, False),
    ("ad_revenue_by_country", V.ad_revenue_by_country, False),
]


@pytest.fixture(scope="module")
def log(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "visit_log.parquet"))


def test_approximate_jobs_stay_within_bounds(spark, sf_dir, log):
    exact = dict(duckdb_rows(sql_text("visits", "distinct_visitors_by_country_exact"), sf_dir))
    approx = dict(spark_rows(V.distinct_visitors_by_country_approx(log)))
    assert set(approx) == set(exact)
    for country, true in exact.items():
        if true < 100:
            assert approx[country] == true
        else:
            assert abs(approx[country] - true) <= 0.05 * true

    counts = dict(spark_rows(V.visits_by_country(log)))
    c10 = sorted(counts.values(), reverse=True)[9]
    top = spark_rows(V.top_countries_approx(log))
    assert len(top) <= 10
    assert [r[1] for r in top] == sorted((r[1] for r in top), reverse=True)
    chosen = {r[0] for r in top}
    for country, est in top:
        assert abs(est - counts[country]) <= 0.01 * counts[country]
        assert counts[country] >= 0.98 * c10
    assert all(c in chosen for c, n in counts.items() if n >= 1.02 * c10)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line string")


def test_top_countries_tie_at_cut_and_fewer_than_k(spark):
    rows = [("f", f"ip,u,2001-01-01,1,a,{c},l,w,1") for c in ["B", "A", "C", "A", "B", "D"]]
    top = V.top_countries(_lines(spark, rows), k=3).collect()
    assert [(r.country_code, r.visits) for r in top] == [("A", 2), ("B", 2), ("C", 1)]
    assert len(V.top_countries(_lines(spark, rows), k=10).collect()) == 4


def test_month_pools_years(spark):
    rows = [("f", "ip,u,2001-10-01,1,Mozilla,X"), ("f", "ip,u,2009-10-31,1,Mozilla,X")]
    counts = V.browser_month_counts(_lines(spark, rows)).collect()
    assert [(r.browser, r.date, r.number) for r in counts] == [("MOZILLA", "OCTOBER", 2)]
    by_year = sorted((r.date, r.number) for r in V.browser_year_month_counts(_lines(spark, rows)).collect())
    assert by_year == [("2001-OCTOBER", 1), ("2009-OCTOBER", 1)]


def test_plans_stay_in_the_jvm_and_use_top_k(spark, log):
    plan = V.top_countries(log)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for job in (V.browser_month_counts, V.visit_log_parse, V.unknown_user_agents):
        text = job(log)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text
