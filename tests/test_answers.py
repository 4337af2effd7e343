"""Questions, answers and tags on small posts built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tally.operators.positions import values_at

POSTS = ("_Id long, _PostTypeId long, _ParentId long, _OwnerUserId long, _Score long, _Tags string, "
         "_CreationDate timestamp")


def _post(i, kind, parent=None, user=None, score=0, tags=None, second=0):
    return i, kind, parent, user, score, tags, dt.datetime(2015, 1, 1) + dt.timedelta(seconds=second)


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame([
        _post(1, 1, tags="<a><b><a>"), _post(2, 1, tags="<a><b><c>", second=5), _post(3, 1, tags="<A>"),
        _post(4, 1, tags="|a|b|"), _post(5, 4, tags="<c><d>"),
        _post(10, 2, 1, 7, 5, second=30), _post(11, 2, 1, 8, -2, second=10), _post(12, 2, 2, 8, 7, second=2),
        _post(13, 2, 2, None, 50, second=1), _post(14, 2, 99, 7, 100), _post(15, 2, 3, 7, 1, second=0)], POSTS)


def test_positions_of_a_hot_group(spark):
    rng = random.Random(1)
    groups = {"hot": [rng.randint(0, 3000) for _ in range(5000)], "few": [3, 1, 2], "one": [9], "same": [4] * 50}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("few", None), (None, 1)]
    found = values_at(spark.createDataFrame(rows, "g string, v int"), ["g"], "v",
                      {"low": (1, 4), "middle": (1, 2), "high": (3, 4)})
    expected = {g: (len(v), *(sorted(v)[-(-a * len(v) // b) - 1] for a, b in ((1, 4), (1, 2), (3, 4))))
                for g, v in groups.items()}
    assert {r.g: tuple(r)[1:] for r in found.collect()} == expected
