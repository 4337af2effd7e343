"""Jobs that learn from the table they score: quality, and no row informs its own result."""

from __future__ import annotations

import math
import random

import pytest

from tally.plans.salary_model import vacancy_salary_estimates
from tally.plans.tag_suggestions import question_tag_suggestions

VACANCIES = ("id string, name string, salary struct<`from`: bigint, currency: string>, address struct<city: string>, "
             "area struct<name: string>, employer struct<id: string>, snippet struct<requirement: string>, published_at timestamp_ntz")
POSTS = "_Id long, _PostTypeId long, _Title string, _Body string, _Tags string"


def _estimates(spark, rows):
    return {r.id: r for r in vacancy_salary_estimates(spark.createDataFrame(rows, VACANCIES)).collect()}


def test_salaries_follow_title_and_city_but_not_the_vacancy_itself(spark):
    import datetime as dt
    rng = random.Random(1)
    pay = {"cook": 20_000, "driver": 40_000, "architect": 160_000}  # made-up wages
    rows = []
    for i in range(1500):
        title, city = rng.choice(list(pay)), rng.choice(["A", "B", None])
        wage = int(pay[title] * (2 if city == "B" else 1) * rng.uniform(0.9, 1.1))
        salary = rng.choice([(wage, "RUR")] * 12 + [(1, "RUR"), (999_999_999, "RUR"), (50, "USD"), None, (None, "RUR")])
        rows.append((str(i), title, salary, (city,), None, ("e",), (f"<b>{title}</b> work",), dt.datetime(2016, 5, 1)))
    found = _estimates(spark, rows)
    right = [abs(math.log(r.stated_salary / r.estimate)) for r in found.values()
             if r.stated_salary and 10 < r.stated_salary < 10 ** 8]
    middle = sorted(r.stated_salary for r in found.values() if r.stated_salary)[len(right) // 2]
    plain = [abs(math.log(r.stated_salary / middle)) for r in found.values()
             if r.stated_salary and 10 < r.stated_salary < 10 ** 8]
    assert len(found) == 1500 and sum(right) < 0.5 * sum(plain)
    at = next(i for i, row in enumerate(rows) if row[2] == (1, "RUR"))
    rows[at] = (*rows[at][:2], (90_000, "RUR"), *rows[at][3:])
    changed = _estimates(spark, rows)
    assert changed[str(at)].stated_salary == 90_000
    assert changed[str(at)].estimate == pytest.approx(found[str(at)].estimate, rel=1e-9)


def test_few_salaries_give_the_mean_of_the_others(spark):
    import datetime as dt
    row = lambda i, salary: (i, None, salary, None, None, None, None, dt.datetime(2016, 5, 1))
    found = _estimates(spark, [row("a", (100, "RUR")), row("b", (400, "RUR")), row("c", None)])
    assert {i: r.estimate for i, r in found.items()} == {
        "a": pytest.approx(400), "b": pytest.approx(100), "c": pytest.approx(200)}
    found = _estimates(spark, [row("a", (100, "RUR")), row("c", (5, "USD"))])
    assert found["a"].estimate is None and found["c"].estimate == pytest.approx(100)
    assert _estimates(spark, []) == {}


def _suggestions(spark, rows):
    found = {}
    for r in sorted(question_tag_suggestions(spark.createDataFrame(rows, POSTS)).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.post_id, []).append((r.tag, r.score))
    return found


def test_words_suggest_their_tags_but_own_tags_do_not(spark):
    rng = random.Random(2)
    rows, topics = [], [f"t{i}" for i in range(12)]
    for i in range(1200):  # made-up questions: two words of the title speak for the tag
        topic = rng.choice(topics)
        filler = " ".join(rng.choices(["how", "why", "does", "it", "fail", "work", "when"], k=6))
        tags = f"<{topic}><common>" if i % 10 else None
        rows.append((i, 1, f"{topic}lib {filler}", f"<p>{topic}func() {filler}</p>", tags))
    rows.append((5000, 2, None, "an answer", None))
    found = _suggestions(spark, rows)
    assert set(found) == set(range(1200)) and all(len({t for t, _ in s}) == 5 for s in found.values())
    assert all([x for _, x in s] == sorted((x for _, x in s), reverse=True) for s in found.values())
    hits = [f"<{r[2].split('lib')[0]}>" in [t for t, _ in found[r[0]][:2]] for r in rows[:1200]]
    assert sum(hits) > 0.95 * len(hits)
    for tags in ("<t3><t4><new>", None):
        changed = list(rows)
        changed[7] = (*rows[7][:4], tags)
        assert _suggestions(spark, changed)[7] == found[7]


def test_suggestions_run_out_with_the_other_questions_tags(spark):
    rows = [(1, 1, "a", "b", "<x><y>"), (2, 1, None, None, "<y>"), (3, 1, "", "", None)]
    found = {i: [t for t, _ in s] for i, s in _suggestions(spark, rows).items()}
    assert found == {1: ["<y>"], 2: ["<x>", "<y>"], 3: ["<y>", "<x>"]}
    assert _suggestions(spark, rows[2:]) == {} == _suggestions(spark, [])
