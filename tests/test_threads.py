"""Question threads and the standing of authors on small posts built here."""

from __future__ import annotations

import random

import numpy as np

from tally.plans.threads import _next_scores, expert_rank, question_threads, write_question_threads

POSTS = ("_Id long, _PostTypeId long, _ParentId long, _AcceptedAnswerId long, _OwnerUserId long, _Score long, "
         "_Title string, _Body string, _Tags string")


def test_threads_hold_every_answer_in_order(spark, tmp_path):
    posts = spark.createDataFrame([
        (1, 1, None, 12, 5, 0, "T", "<p>q\n</p>", "<b><A><b>"), (2, 1, None, None, None, 0, None, "alone", None),
        (10, 2, 1, None, 6, 9, None, "high", None), (11, 2, 1, None, None, 3, None, "x", None),
        (12, 2, 1, None, 7, -1, None, "chosen", None), (13, 2, 1, None, 7, 9, None, "high too", None),
        (14, 2, 99, None, 7, 9, None, "lost", None)], POSTS)
    threads = question_threads(posts)
    write_question_threads(threads, str(tmp_path / "threads"))
    for df in (threads, spark.read.schema(threads.schema).json(str(tmp_path / "threads"))):
        rows = {r.post_id: r for r in df.collect()}
        assert set(rows) == {1, 2} and rows[2].answers == [] and rows[2].tags == [] and rows[2].title is None
        assert rows[1].tags == ["<b>", "<A>", "<b>"] and rows[1].body == "<p>q\n</p>"
        assert [(a.answer_id, a.accepted, a.score, a.user_id) for a in rows[1].answers] == [
            (12, True, -1, 7), (10, False, 9, 6), (13, False, 9, 7), (11, False, 3, None)]


def test_expert_scores_solve_their_equation(spark):
    rng = random.Random(6)
    asker = {q: rng.choice([None, *range(12)]) for q in range(60)}
    answers = [(100 + i, rng.randrange(70), rng.choice([None, *range(4), *range(20)])) for i in range(150)]
    posts = [(q, 1, None, None, u, 0, "", "", None) for q, u in asker.items()]
    posts += [(i, 2, q, None, u, 0, "", "", None) for i, q, u in answers]
    links = [(asker[q], u) for _, q, u in answers if asker.get(q) is not None and u is not None and asker[q] != u]
    users = sorted({u for link in links for u in link})
    received = {u: sum(a == u for a, _ in links) for u in users}
    step = np.zeros((len(users), len(users)))
    for a, b in links:
        step[users.index(b), users.index(a)] += 1 / received[a]
    step[:, [not received[u] for u in users]] = 1 / len(users)
    expected = np.linalg.solve(np.eye(len(users)) - 0.85 * step, np.full(len(users), 0.15 / len(users)))
    rows = {r.user_id: r for r in expert_rank(spark.createDataFrame(posts, POSTS)).collect()}
    assert sorted(rows) == users and all(rows[u].answers == sum(b == u for _, b in links) for u in users)
    np.testing.assert_allclose([rows[u].score for u in users], expected, rtol=1e-3)
    assert abs(sum(r.score for r in rows.values()) - 1) < 1e-9


def test_steps_between_scores_send_no_table_through_the_driver(spark):
    scores = spark.createDataFrame([(1, 0, 1.0), (2, 1, 1.0)], "user_id long, answers long, score double")
    links = spark.createDataFrame([(1, 2, 0.85)], "asker long, answerer long, part double")
    found = _next_scores(scores, links, scores.drop("score"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.user_id: r.score for r in found.collect()} == {1: 1.0, 2: 1.85}


def test_no_posts_give_no_experts(spark):
    assert expert_rank(spark.createDataFrame([], POSTS)).count() == 0
