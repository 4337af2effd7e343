"""The Q&A site's XML dump: one ``row`` element per post, its fields as attributes.

Every row stands on a line of its own, so a dump of any size is split by lines over all
tasks, although it is a single XML document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Attributes of a row, under the names they get as columns.
POST_SCHEMA = ("_Id bigint, _PostTypeId bigint, _ParentId bigint, _AcceptedAnswerId bigint, _CreationDate timestamp, "
               "_Score bigint, _ViewCount bigint, _Body string, _OwnerUserId bigint, _LastActivityDate timestamp, "
               "_Title string, _Tags string, _AnswerCount bigint, _CommentCount bigint")

XML_OPTIONS = {
    "attributePrefix": "_",
    "ignoreSurroundingSpaces": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]",
    "timeZone": "UTC",
    "mode": "FAILFAST",  # a damaged row stops the import instead of leaving a gap
}


def read_posts_dump(spark: SparkSession, path: str) -> DataFrame:
    """Typed posts of a dump file or folder; times are UTC.

    An absent attribute gives NULL, an empty one an empty string. Text keeps its spaces and
    line breaks and is unescaped once, so a body that shows ``&lt;`` still does.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    rows = lines.where(F.trim("value").startswith("<row "))
    return rows.select(F.from_xml("value", POST_SCHEMA, XML_OPTIONS).alias("post")).select("post.*")


def import_posts_dump(spark: SparkSession, dump_path: str, json_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a dump's posts as JSON lines, which the tag jobs read, and return the typed posts."""
    posts = read_posts_dump(spark, dump_path)
    posts.write.mode(mode).json(json_path)
    return posts
