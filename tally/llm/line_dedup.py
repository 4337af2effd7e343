"""Drop boilerplate lines: those on a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import free_names, stored
from tally.llm.texts import WORD_PATTERN

MAX_RATIO = 0.01   # largest share of a site's pages that a line may stand on ...
SPARE_PAGES = 4    # ... beyond this number of pages, since on small sites a share says little
RUN_WORDS = 5      # a line with a run of so many words of a frequent line is an edited copy of it
OWN_SHARE = 0.1    # a page with less text of its own than this is a copy of other pages


def _key(host: Column, text: Column) -> Column:
    return F.xxhash64(host.isNull(), host, text)


def _lines(text: Column) -> Column:
    """Lines without surrounding spaces, each once; blank ones are left out."""
    return F.array_distinct(F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != ""))


def _runs(lines: DataFrame) -> DataFrame:
    """``lines`` (``host``, ``line``, ...) with ``n_words`` and one row for each ``run`` of words; a short line is one run."""
    split = lines.withColumn("words", F.regexp_extract_all("line", F.lit(f"({WORD_PATTERN})")))
    hashed = split.withColumn("words", F.transform("words", lambda x: F.xxhash64(x))).withColumn("n_words", F.size("words"))
    run = lambda x, i: F.xxhash64(F.col("host").isNull(), "host", x, *[F.get("words", i + k) for k in range(1, RUN_WORDS)])
    runs = F.slice(F.transform("words", run), 1, F.greatest(F.col("n_words") - RUN_WORDS + 1, F.lit(1)))
    return hashed.select(*lines.columns, "n_words", F.explode(F.array_distinct(runs)).alias("run"))


def _by_host(lines: DataFrame) -> DataFrame:
    """``of`` and ``frequent``: the keys of each host's lines. Stored, so that Spark broadcasts it only if it is small."""
    return stored(lines.groupBy(F.col("host").alias("of")).agg(F.collect_list("key").alias("frequent")), "frequent-lines")


def original_pages(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """``page`` of those ``pages`` (``host``, ``page``, ``text``) with frequent lines that also say something of their own.

    A line is a page's own if none of its word runs stands in a ``frequent`` line of the host.
    """
    held = pages.join(frequent, F.col("host").eqNullSafe(F.col("of"))).select(
        "host", "page", "frequent", _lines(F.col("text")).alias("lines")).withColumn(
        "is_frequent", F.transform("lines", lambda x: F.array_contains("frequent", _key(F.col("host"), x)))).where(
        F.exists("is_frequent", lambda x: x))
    listed = held.select("host", "page", F.explode(F.arrays_zip("lines", "is_frequent")).alias("x")).select(
        "host", "page", F.col("x.lines").alias("line"), F.col("x.is_frequent").alias("is_frequent"))
    known = stored(_runs(listed.where("is_frequent").select("host", "line").distinct())
                   .select(F.col("run").alias("known")).distinct(), "frequent-runs")
    # Frequent lines count as known without a look at their runs.
    other = (_runs(listed.where("not is_frequent").select("host", "page", "line")).join(known, F.col("run") == F.col("known"), "left")
             .groupBy("page", F.xxhash64("line").alias("line")).agg(F.max("n_words").alias("n_words"), F.count("known").alias("shared")))
    own = other.groupBy("page").agg(F.sum(F.when(F.col("shared") == 0, F.col("n_words")).otherwise(0)).alias("own"),
                                    F.sum("n_words").alias("others"))
    frequent_words = listed.where("is_frequent").groupBy("page", F.xxhash64("line").alias("line")).agg(
        F.max(F.regexp_count("line", F.lit(WORD_PATTERN))).alias("n_words")).groupBy("page").agg(F.sum("n_words").alias("n_words"))
    return own.join(frequent_words, "page").where(F.col("own") > OWN_SHARE * (F.col("others") + F.col("n_words"))).select("page")


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text",
                      max_ratio: float = MAX_RATIO) -> DataFrame:
    """``of`` (host) and ``frequent``: keys of the lines on over ``max_ratio`` of the host's pages, and four more.

    Lines are compared without surrounding spaces; blank ones never count. Equal pages count
    as one. So do, together, all pages of a host that say next to nothing of their own:
    they are copies of each other with small changes, which don't make their lines
    boilerplate. A menu on pages that differ otherwise is counted on each.

    Counts are sums of partial counts over (line, page) keys, so one large host or one
    very frequent line is spread over all tasks. A host keeps at most (lines per page) /
    ``max_ratio`` lines.
    """
    pages = docs.select(F.col(f"`{host}`").alias("host"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    pages = pages.withColumn("page", _key(F.col("host"), F.col("text")))
    # The key 0 stands for the page itself: it counts the host's pages in the same aggregation.
    keys = F.transform(_lines(F.col("text")), lambda x: _key(F.col("host"), x))
    seen = pages.select("host", "page", F.explode(F.concat(F.array(F.lit(0).cast("long")), keys)).alias("key"))
    counted = stored(seen.distinct().groupBy("host", "key").count().where(
        (F.col("count") > SPARE_PAGES) | (F.col("key") == 0)), "line-pages")
    totals = counted.where("key = 0").select(F.col("host").alias("_host"), (SPARE_PAGES + max_ratio * F.col("count")).alias("most"))
    often = stored(counted.where("key <> 0").join(totals, F.col("host").eqNullSafe(F.col("_host")))
                   .where(F.col("count") > F.col("most")).select("host", "key", "most"), "often-seen")
    frequent = _by_host(often)
    if often.isEmpty():
        return frequent
    original = stored(original_pages(pages, frequent), "original-pages").withColumnRenamed("page", "original")
    stands = seen.join(often.select(F.col("key").alias("often"), "most"), F.col("key") == F.col("often")).select(
        "host", "page", "key", "most").distinct()
    pages_of = stands.join(original, F.col("page") == F.col("original"), "left").groupBy("host", "key", "most").agg(
        (F.count("original") + F.max(F.col("original").isNull().cast("int"))).alias("count"))
    return _by_host(pages_of.where(F.col("count") > F.col("most")))


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text",
                     max_ratio: float = MAX_RATIO) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``; every row and column stays.

    A null host is a site of its own. A null text stays null and a text made of
    boilerplate alone becomes empty. Line order, blank lines and repeated rows stay.
    Columns may have any names.
    """
    added, site_of = free_names(docs, "boilerplate", "site")
    found = boilerplate_lines(docs, host, text, max_ratio).select(
        F.col("of").alias(site_of), F.col("frequent").alias(added))
    site, whole = F.col(f"`{host}`"), F.col(f"`{text}`")
    kept = F.array_join(F.filter(F.split(whole, "\n"), lambda x: ~F.array_contains(added, _key(site, F.trim(x)))), "\n")
    cut = F.when(F.col(added).isNull(), whole).otherwise(kept).alias(text)
    return docs.join(found, site.eqNullSafe(F.col(site_of)), "left").select(
        *[cut if c == text else F.col(f"`{c}`") for c in docs.columns])
