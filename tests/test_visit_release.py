"""The shareable copy of the visit log, on lines made up for the test."""

from __future__ import annotations

import pytest

from tally.plans.visit_release import visit_log_release


def _line(ip, url="http://a.b/c?d#e", agent="A", word="w"):
    return f"{ip},{url},2010-01-02,1.5,{agent},USA,en,{word},3"


def test_only_shared_values_stay_and_visitors_are_hidden(spark):
    texts = [_line(f"1.1.1.{i}", word="rare" if i < 4 else "w") for i in range(9)] + [_line("1.1.1.1", "u#x?y", "B")] * 6 + ["junk"]
    lines = spark.createDataFrame([("f", t) for t in texts], "file string, line string")
    rows = visit_log_release(lines, b"made-up key").collect()
    assert len(rows) == 15 and len({r.visitor for r in rows}) == 9
    assert {r.url for r in rows} == {"http://a.b/c", "u"}
    assert sorted((r.user_agent or "", r.search_word or "") for r in rows) == sorted(
        [("", "w")] * 6 + [("A", "")] * 4 + [("A", "w")] * 5)
    again, other = (({r.visitor for r in visit_log_release(lines, key).collect()}) for key in (b"made-up key", b"other"))
    assert again == {r.visitor for r in rows} and not other & again
    with pytest.raises(ValueError):
        visit_log_release(lines, b"")
