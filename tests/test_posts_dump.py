"""Reading an XML dump written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tally.plans.tags import post_tags
from tally.sources.json_lines import read_posts_json
from tally.sources.posts_dump import import_posts_dump, read_posts_dump

# A made-up dump: escaped markup, white space, an empty and an absent attribute.
DUMP = """﻿<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" PostTypeId="1" CreationDate="2015-01-02T03:04:05.123" Score="-3" Body="&lt;p&gt;a &amp;lt; b&#xA;&#x9; \N{GRINNING FACE} &quot;c&quot;&lt;/p&gt; " Title="" Tags="&lt;a&gt;&lt;b c&gt;" />
  <row Id="2" PostTypeId="2" ParentId="1" CreationDate="2015-01-02T03:04:05.123456" Score="0" Body="null" Extra="x"/>
</posts>
"""


def test_attributes_are_typed_and_unescaped_once(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "Posts.xml"), "w", encoding="utf-8") as file:
        file.write(DUMP)
    posts = import_posts_dump(spark, f"{tmp_dir}/Posts.xml", f"{tmp_dir}/json")
    first, second = sorted(posts.collect())
    assert first._Body == '<p>a &lt; b\n\t \N{GRINNING FACE} "c"</p> ' and (first._Title, first._Tags) == ("", "<a><b c>")
    assert (first._CreationDate, first._Score, first._ParentId) == (dt.datetime(2015, 1, 2, 3, 4, 5, 123000), -3, None)
    assert (second._Body, second._Title, second._ParentId) == ("null", None, 1)
    assert second._CreationDate.microsecond == 123456
    tags = post_tags(read_posts_json(spark, f"{tmp_dir}/json")).collect()
    assert [(r.post_id, r.tag) for r in tags] == [(1, "<a>"), (1, "<b c>")]


def test_a_damaged_row_stops_the_import(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "Posts.xml"), "w", encoding="utf-8") as file:
        file.write(DUMP.replace('Score="0" Body="null"', 'Score="0 Body="null"'))
    with pytest.raises(Exception):
        read_posts_dump(spark, f"{tmp_dir}/Posts.xml").collect()
