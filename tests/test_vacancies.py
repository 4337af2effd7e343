"""Vacancy salary jobs: DuckDB cross-checks and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from tally.plans import vacancies as VC

from helpers import  spark_rows

CHECKED = [
    ("developer_salary_by_city", VC.developer_salary_by_city, True),
    ("designer_salary_by_city", VC.designer_salary_by_city, True),
    ("administrator_salary_by_city", VC.administrator_salary_by_city, True),
    ("salary_by_role_and_city", VC.salary_by_role_and_city, False),
    ("vacancy_role_matches", VC.vacancy_role_matches, False),
    ("vacancy_current", VC.vacancy_current, False),
    ("salary_by_role_and_city_current", VC.salary_by_role_and_city_current, False),
]


@pytest.fixture(scope="module")
def vacancies(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "vacancies.parquet"))


SCHEMA = ("id string, name string, salary struct<`from`: bigint, `to`: bigint, currency: string>, "
          "address struct<city: string>, published_at timestamp, archived boolean")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_hand_computed_means(spark):
    # Made-up vacancies: roles overlap, keywords are substrings, nulls drop rows.
    t = dt.datetime(2016, 6, 1)
    rows = [
        ("1", "Ведущий программист", (100000, None, "RUR"), ("Москва",), t, False),
        ("2", "java developer", (50001, None, "RUR"), ("Москва",), t, False),
        ("3", "Developer / Programmer", (60000, None, "RUR"), ("Казань",), t, False),
        ("4", "Designer / Developer", (40000, None, "RUR"), ("Казань",), t, False),
        ("5", "Веб-дизайнер", (45000, None, "RUR"), ("Москва",), t, False),
        ("6", "Администратор салона", (20000, None, "RUR"), ("Казань",), t, False),
        ("7", "Database Administrator", (0, None, "RUR"), ("Казань",), t, False),
        ("8", "Разработчик", (900000, None, "RUR"), ("Москва",), t, False),
        ("9", "Developer", (None, None, None), ("Омск",), t, False),
        ("10", "Developer", None, ("Омск",), t, False),
        ("11", "Developer", (70000, None, "RUR"), None, t, False),
        ("12", None, (70000, None, "RUR"), ("Омск",), t, False),
    ]
    df = _rows(spark, rows)
    dev = [(r.city, r.avg_salary) for r in VC.developer_salary_by_city(df).collect()]
    assert dev == [("Москва", 75000.5), ("Казань", 50000.0)]
    des = [(r.city, r.avg_salary) for r in VC.designer_salary_by_city(df).collect()]
    assert des == [("Москва", 45000.0), ("Казань", 40000.0)]
    adm = [(r.city, r.avg_salary) for r in VC.administrator_salary_by_city(df).collect()]
    assert adm == [("Казань", 10000.0)]
    combined = {(r.role, r.city): (r.avg_salary, r.vacancies)
                for r in VC.salary_by_role_and_city(df).collect()}
    assert combined[("developer", "Казань")] == (50000.0, 2)
    assert combined[("designer", "Казань")] == (40000.0, 1)
    matches = sorted((r.id, r.role) for r in VC.vacancy_role_matches(df).collect())
    assert ("4", "designer") in matches and ("4", "developer") in matches
    assert not [m for m in matches if m[0] == "12"]


def test_current_snapshot_rules(spark):
    # Made-up snapshots of two vacancies, with ties on publication time.
    t1, t2 = dt.datetime(2016, 6, 1), dt.datetime(2016, 7, 1)
    rows = [
        ("1", "old", (10, None, "RUR"), ("A",), t1, False),
        ("1", "new", (5, None, "RUR"), ("A",), t2, True),
        ("1", "new", (5, None, "RUR"), ("A",), t2, True),
        ("2", "x", None, ("B",), t1, False),
        ("2", "y", (1, None, "USD"), None, t1, False),
    ]
    got = {r.id: r for r in VC.vacancy_current(_rows(spark, rows)).collect()}
    assert (got["1"].name, got["1"].salary_from, got["1"].snapshots, got["1"].archived) == ("new", 5, 3, True)
    assert (got["2"].name, got["2"].salary_from, got["2"].city, got["2"].snapshots) == ("y", 1, None, 2)


def test_sql_view_version_matches(spark, vacancies):
    for keywords in (VC.DEVELOPER_KEYWORDS, VC.DESIGNER_KEYWORDS, ("o'brien",)):
        assert spark_rows(VC.salary_by_city_sql(vacancies, keywords)) == \
            spark_rows(VC.salary_by_city(vacancies, keywords))


def test_json_scan_with_absent_objects_and_fields(spark, tmp_dir):
    from tally.sources.json_lines import read_vacancies_json, vacancy_scan_fields
    # Made-up vacancy records: no record has salary.to, one lacks salary and address.
    path = os.path.join(tmp_dir, "vacancies.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"id":"1","name":"Разработчик\\u00a0Java","salary":{"from":9007199254740993,"currency":"RUR"},'
                 '"address":{"city":"Москва"}}\n')
        fh.write('{"id":"2","name":null}\n')
        fh.write('{"id":"2","name":null}\n')
    rows = sorted(tuple(r) for r in vacancy_scan_fields(read_vacancies_json(spark, path)).collect())
    assert rows == [("1", "Разработчик Java", 9007199254740993, None, "RUR", "Москва"),
                    ("2", None, None, None, None, None), ("2", None, None, None, None, None)]


def test_post_json_scan_keeps_id_digits_and_unusual_tags(spark, tmp_dir):
    from tally.plans.tags import posts_json_tags
    # Made-up post records with extra attributes, a missing tag string and odd tag strings.
    path = os.path.join(tmp_dir, "posts.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"_Id":9007199254740993,"_Tags":"<a><b>","_Body":"<p>x</p>","_Score":-2}\n')
        fh.write('{"_Id":2,"_Body":"answer"}\n')
        fh.write('{"_Id":3,"_Tags":""}\n')
        fh.write('{"_Id":4,"_Tags":"|a|b|"}\n')
    rows = sorted(tuple(r) for r in posts_json_tags(spark, path).collect())
    assert rows == [("3", ""), ("4", "|a|b|"), ("9007199254740993", "<a><b>")]


def test_salaries_from_minimal_json_with_fractions(spark, tmp_dir):
    from tally.plans.vacancies import salary_by_city_from_json
    path = os.path.join(tmp_dir, "vacancies.json")
    with open(path, "w") as file:  # made-up vacancies with only the fields that matter
        for salary in (100.5, 101.5):
            file.write('{"name": "Developer", "salary": {"from": %s}, "address": {"city": "A"}}\n' % salary)
    rows = salary_by_city_from_json(spark, path, keywords=["DEVELOPER"]).collect()
    assert [tuple(r) for r in rows] == [("A", 101.0)]
