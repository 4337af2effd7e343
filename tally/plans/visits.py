"""Web-visit log statistics.

Every transform takes the ``(file, line)`` rows a text scan of the log folder
returns (see :mod:`tally.sources.logs`). A clean line has nine comma-separated
fields: source IP, destination URL, visit date, ad revenue, user agent, country
code, language code, search word and duration. Each job decides for itself how
many fields a line needs, so a short line is skipped by a country count but can
still be counted by a month count.

All work is built-in column expressions, so scans, filters and the partial
(map-side) aggregation before every shuffle stay inside whole-stage codegen.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.agents import BROWSER_RULES, UNKNOWN_BROWSER, browser_label
from tally.functions.dates import month_name, parse_iso_date, year_month_name
from tally.functions.text import FIELD_DELIMITER, field, is_decimal_number, is_int32, split_fields
from tally.operators.compute_once import with_computed
from tally.operators.topk import top_k
from tally.session import scratch_path
from tally.sources.jdbc import embedded_database_url, read_table, write_table
from tally.sources.logs import read_log_folder

# Log folder read when a job is given no path, relative to the working directory.
DEFAULT_LOG_PATH = "src/main/resources/data/uservisits"
DEFAULT_TOP_K = 10
SKETCH_GROUPS = 64
# Database the browser report is stored in when no URL is given, and its user.
DEFAULT_REPORT_URL = embedded_database_url("testdb")
DEFAULT_REPORT_USER = "sa"
# Database table the browser report is stored in.
REPORT_TABLE = "user_visit"
# Column DDL for the stored report; plain VARCHARs keep string equality usable in
# every database.
REPORT_COLUMN_TYPES = "browser VARCHAR(4000), date VARCHAR(64)"

# Positions of the fields of a clean line (0-based).
SOURCE_IP, DEST_URL, VISIT_DATE, AD_REVENUE, USER_AGENT = 0, 1, 2, 3, 4
COUNTRY_CODE, LANGUAGE_CODE, SEARCH_WORD, DURATION = 5, 6, 7, 8
CLEAN_FIELD_COUNT = 9

# Quarantine reasons, in the order the checks are made.
REASON_FIELD_COUNT = "field_count"
REASON_BAD_DATE = "bad_date"
REASON_BAD_NUMBER = "bad_number"


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line) and ``n_fields`` to log lines, splitting each line once."""
    split = with_computed(lines, lines.columns, {"fields": split_fields(F.col("line"))})
    return split.withColumn("n_fields", F.size("fields"))


# --------------------------------------------------------------------------- countries


def country_fields(lines: DataFrame) -> DataFrame:
    """Country field of every line with at least six fields, verbatim."""
    return (with_fields(lines).where(F.col("n_fields") >= COUNTRY_CODE + 1)
            .select(field(F.col("fields"), COUNTRY_CODE).alias("country_code"),
                    field(F.col("fields"), SOURCE_IP).alias("source_ip")))


def visits_by_country(lines: DataFrame) -> DataFrame:
    """Visit lines per country code; case, spaces and empty codes are kept apart."""
    return country_fields(lines).groupBy("country_code").agg(F.count(F.lit(1)).alias("visits"))


def top_countries(lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` country codes with most visit lines, by visits descending then code.

    Plans as partial count, one shuffle of per-partition partial counts, final
    count and a ``TakeOrderedAndProject`` that keeps only ``k`` rows per task.
    """
    return top_k(visits_by_country(lines), k, [F.desc("visits"), F.asc("country_code")])


def top_countries_approx(lines: DataFrame, k: int = DEFAULT_TOP_K,
                         max_items_tracked: int = 100_000) -> DataFrame:
    """Approximate top ``k`` countries from a mergeable frequent-items sketch.

    Each task keeps a sketch of at most ``max_items_tracked`` items, so memory is
    bounded however many distinct codes the log holds; counts are exact while
    the distinct codes fit and otherwise carry an error of a few parts in
    ``max_items_tracked`` of all lines. The tasks' sketches are first merged in
    ``SKETCH_GROUPS`` groups side by side, so the last task merges only that many.
    """
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS))
    merged = (country_fields(lines).withColumn("sketch_group", group).groupBy("sketch_group")
              .agg(F.expr(f"approx_top_k_accumulate(country_code, {int(max_items_tracked)})").alias("sketch"))
              .agg(F.expr(f"approx_top_k_combine(sketch, {int(max_items_tracked)})").alias("sketch")))
    return (merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("t"))
            .select(F.col("t.item").alias("country_code"),
                    F.col("t.count").cast("double").alias("visits_estimate"))
            .orderBy(F.desc("visits_estimate"), F.asc("country_code")))


def distinct_visitors_by_country_approx(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct source IPs per country from HyperLogLog sketches.

    ``lg_config_k`` = 14 gives a relative standard error near 0.8%; small sets
    are counted exactly by the sketch's coupon list.
    """
    return (country_fields(lines).groupBy("country_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("source_ip", lg_config_k))
                 .cast("double").alias("visitors_estimate")))


# --------------------------------------------------------------------------- parsing


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (NULL when well-formed).

    The reason is the first failed check: field count, then date, then numbers.
    """
    f = F.col("fields")
    date = parse_iso_date(field(f, VISIT_DATE))
    reason = (F.when(F.col("n_fields") != CLEAN_FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
              .when(date.isNull(), F.lit(REASON_BAD_DATE))
              .when(~(is_decimal_number(field(f, AD_REVENUE)) & is_int32(field(f, DURATION))),
                    F.lit(REASON_BAD_NUMBER)))
    return with_fields(lines).select(
        "file", "line", reason.alias("reason"),
        field(f, SOURCE_IP).alias("source_ip"),
        field(f, DEST_URL).alias("dest_url"),
        date.alias("visit_date"),
        field(f, AD_REVENUE).alias("ad_revenue_text"),
        field(f, USER_AGENT).alias("user_agent"),
        field(f, COUNTRY_CODE).alias("country_code"),
        field(f, LANGUAGE_CODE).alias("language_code"),
        field(f, SEARCH_WORD).alias("search_word"),
        field(f, DURATION).alias("duration_text"))


VISIT_COLUMNS = ["file", "source_ip", "dest_url", "visit_date", "ad_revenue", "user_agent",
                 "country_code", "language_code", "search_word", "duration"]
QUARANTINE_COLUMNS = ["file", "line", "reason"]


def well_formed_visits(judged: DataFrame) -> DataFrame:
    """Typed visit rows of the well-formed lines of :func:`judged_lines`."""
    return (judged.where(F.col("reason").isNull())
            .select("file", "source_ip", "dest_url", "visit_date",
                    F.col("ad_revenue_text").cast("double").alias("ad_revenue"),
                    "user_agent", "country_code", "language_code", "search_word",
                    F.col("duration_text").cast("int").alias("duration")))


def malformed_lines(judged: DataFrame) -> DataFrame:
    """Quarantine rows ``(file, line, reason)`` of :func:`judged_lines`."""
    return judged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def visit_log_parse(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed line (nine fields, real date, numeric revenue and duration)."""
    return well_formed_visits(judged_lines(lines))


def visit_log_repair(lines: DataFrame) -> DataFrame:
    """Visits from lines that have too many fields because their user agent contains commas.

    The first four and the last four fields are taken as they are; those between are the user
    agent. A line gives a row if its date and numbers are then right, and none otherwise.
    Such a line never gives a row in :func:`visit_log_parse` as well.
    """
    f, extra = F.col("fields"), F.size("fields") - CLEAN_FIELD_COUNT
    agent = F.array_join(F.slice(f, USER_AGENT + 1, extra + 1), FIELD_DELIMITER)
    behind = lambda index: F.get(f, index + extra)
    return (with_fields(lines).where(extra > 0)
            .select("file", field(f, SOURCE_IP).alias("source_ip"), field(f, DEST_URL).alias("dest_url"),
                    parse_iso_date(field(f, VISIT_DATE)).alias("visit_date"), field(f, AD_REVENUE).alias("ad_revenue"),
                    agent.alias("user_agent"), behind(COUNTRY_CODE).alias("country_code"),
                    behind(LANGUAGE_CODE).alias("language_code"), behind(SEARCH_WORD).alias("search_word"),
                    behind(DURATION).alias("duration"))
            .where(F.col("visit_date").isNotNull() & is_decimal_number(F.col("ad_revenue")) & is_int32(F.col("duration")))
            .withColumns({"ad_revenue": F.col("ad_revenue").cast("double"), "duration": F.col("duration").cast("int")}))


def malformed_visit_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a visit row, each with the first check it fails."""
    return malformed_lines(judged_lines(lines))


def parse_log_to_tables(lines: DataFrame, visits_path: str, quarantine_path: str,
                        mode: str = "errorifexists") -> None:
    """Write typed visits to ``visits_path`` and malformed lines to ``quarantine_path``.

    The lines are judged once: the judged rows are persisted for the two
    writes and released afterwards.
    """
    judged = judged_lines(lines).persist()
    try:
        well_formed_visits(judged).write.mode(mode).parquet(visits_path)
        malformed_lines(judged).write.mode(mode).parquet(quarantine_path)
    finally:
        judged.unpersist()


def ad_revenue_by_country(lines: DataFrame) -> DataFrame:
    """Visits, total and mean ad revenue per country over the well-formed visit rows.

    Only lines that parse into visit rows count, so a shifted or truncated
    line never adds a wrong number to a country's revenue.
    """
    return (visit_log_parse(lines).groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("ad_revenue").alias("ad_revenue"),
                 F.avg("ad_revenue").alias("avg_ad_revenue")))


def site_of(url: Column) -> Column:
    """Host part of a URL with A-Z in lower case; empty where there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def site_report(lines: DataFrame) -> DataFrame:
    """Visits, distinct visitors, ad revenue and mean visit length of every visited site.

    Only lines that parse into visit rows count, and of these only those whose URL names a
    site. Visits are first summed up per site and visitor, so a site that draws a large
    share of all visits is spread over all tasks, and its visitors are then simply counted.
    """
    per_visitor = (visit_log_parse(lines).withColumn("site", site_of(F.col("dest_url"))).where(F.col("site") != "")
                   .groupBy("site", "source_ip")
                   .agg(F.count(F.lit(1)).alias("visits"), F.sum("ad_revenue").alias("ad_revenue"),
                        F.sum("duration").alias("duration")))
    return per_visitor.groupBy("site").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("visitors"),
        F.sum("ad_revenue").alias("ad_revenue"), (F.sum("duration") / F.sum("visits")).alias("avg_duration"))


# --------------------------------------------------------------------------- browsers and months


def _dated(lines: DataFrame, min_fields: int) -> DataFrame:
    """Lines with at least ``min_fields`` fields and a real ``yyyy-MM-dd`` date in field 2."""
    f = F.col("fields")
    return (with_fields(lines).where(F.col("n_fields") >= min_fields)
            .select("file", parse_iso_date(field(f, VISIT_DATE)).alias("visit_date"),
                    field(f, USER_AGENT).alias("user_agent"))
            .where(F.col("visit_date").isNotNull()))


def visit_enrichment(lines: DataFrame, rules: Sequence[tuple[str, str]] = BROWSER_RULES) -> DataFrame:
    """Each countable line (five or more fields, real date) with month name and browser label."""
    return _dated(lines, USER_AGENT + 1).select(
        "file", "visit_date", month_name(F.col("visit_date")).alias("month"), "user_agent",
        browser_label(F.col("user_agent"), rules).alias("browser"))


def browser_month_counts(lines: DataFrame, rules: Sequence[tuple[str, str]] = BROWSER_RULES) -> DataFrame:
    """Visits per browser label and calendar month, years pooled; no zero rows."""
    return (_dated(lines, USER_AGENT + 1)
            .select(browser_label(F.col("user_agent"), rules).alias("browser"),
                    month_name(F.col("visit_date")).alias("date"))
            .groupBy("browser", "date").agg(F.count(F.lit(1)).alias("number")))


def browser_year_month_counts(lines: DataFrame,
                              rules: Sequence[tuple[str, str]] = BROWSER_RULES) -> DataFrame:
    """Visits per browser label and year-month (e.g. ``2011-MAY``)."""
    return (_dated(lines, USER_AGENT + 1)
            .select(browser_label(F.col("user_agent"), rules).alias("browser"),
                    year_month_name(F.col("visit_date")).alias("date"))
            .groupBy("browser", "date").agg(F.count(F.lit(1)).alias("number")))


def report_order(counts: DataFrame) -> DataFrame:
    """Browser report order: browser ascending, number descending, date ascending."""
    return counts.orderBy(F.asc("browser"), F.desc("number"), F.asc("date"))


def visits_by_month(lines: DataFrame) -> DataFrame:
    """Visits per calendar month name, years pooled (lines with three or more fields)."""
    return (_dated(lines, VISIT_DATE + 1)
            .groupBy(month_name(F.col("visit_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("visits")))


def visits_by_browser(lines: DataFrame, rules: Sequence[tuple[str, str]] = BROWSER_RULES) -> DataFrame:
    """Visits per browser label over all months."""
    return (_dated(lines, USER_AGENT + 1)
            .groupBy(browser_label(F.col("user_agent"), rules).alias("browser"))
            .agg(F.count(F.lit(1)).alias("visits")))


def _agent_visits(lines: DataFrame) -> DataFrame:
    """Visit lines per distinct user agent (five or more fields, date unchecked)."""
    return (with_fields(lines).where(F.col("n_fields") >= USER_AGENT + 1)
            .groupBy(field(F.col("fields"), USER_AGENT).alias("user_agent"))
            .agg(F.count(F.lit(1)).alias("visits")))


def browser_labels(lines: DataFrame, rules: Sequence[tuple[str, str]] = BROWSER_RULES) -> DataFrame:
    """Each distinct agent with its label and visit count.

    The label is computed after the aggregation, once per distinct agent
    rather than once per line.
    """
    return _agent_visits(lines).select(
        "user_agent", browser_label(F.col("user_agent"), rules).alias("browser"), "visits")


def unknown_user_agents(lines: DataFrame, rules: Sequence[tuple[str, str]] = BROWSER_RULES) -> DataFrame:
    """Agents no rule recognises, with visit counts, to guide new rules."""
    return (_agent_visits(lines)
            .where(browser_label(F.col("user_agent"), rules) == UNKNOWN_BROWSER)
            .select("user_agent", "visits"))


def repeated_visit_lines(lines: DataFrame) -> DataFrame:
    """Whole lines, compared exactly, that occur more than once, with their copy count."""
    return (lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# --------------------------------------------------------------------------- jobs


def top_countries_from_log_folder(spark: SparkSession, log_path: str = DEFAULT_LOG_PATH,
                                  k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top ``k`` countries of every log file under ``log_path``, read as text lines."""
    return top_countries(read_log_folder(spark, log_path), k)


def store_browser_report(counts: DataFrame, url: str, table: str = REPORT_TABLE,
                         properties: dict | None = None) -> None:
    """Create ``table`` and insert the browser-by-month counts; fails if the table exists.

    The counts are at most a few hundred rows, so they are written from one
    partition in a single transaction.
    """
    write_table(counts.repartition(1), url, table, properties, mode="errorifexists",
                column_types=REPORT_COLUMN_TYPES)


def read_browser_report(spark: SparkSession, url: str, table: str = REPORT_TABLE,
                        properties: dict | None = None, partitions: int | None = None,
                        max_number: int | None = None) -> DataFrame:
    """The stored report read back whole, in report order.

    With ``partitions`` and ``max_number`` (an upper estimate of the largest
    count) the table is read as that many parallel ranges of ``number``.
    """
    if partitions and max_number:
        stored = read_table(spark, url, table, properties, partition_column="number",
                            lower_bound=0, upper_bound=max_number, num_partitions=partitions)
    else:
        stored = read_table(spark, url, table, properties)
    return report_order(stored.select("browser", "date", "number"))


def read_browser_report_sql(spark: SparkSession, url: str, table: str = REPORT_TABLE,
                            properties: dict | None = None) -> DataFrame:
    """The stored report through a temporary view and SQL, in report order."""
    read_table(spark, url, table, properties).createOrReplaceTempView("user_visit_report")
    return spark.sql("SELECT browser, date, number FROM user_visit_report "
                     "ORDER BY browser ASC, number DESC, date ASC")


def browser_month_report(spark: SparkSession, lines: DataFrame, url: str,
                         table: str = REPORT_TABLE, properties: dict | None = None) -> DataFrame:
    """Count visits per browser and month, store them in ``table`` and return the read-back rows."""
    store_browser_report(browser_month_counts(lines), url, table, properties)
    return read_browser_report(spark, url, table, properties)


def browser_month_report_from_log_folder(spark: SparkSession, log_path: str = DEFAULT_LOG_PATH,
                                         url: str = DEFAULT_REPORT_URL,
                                         table: str = REPORT_TABLE,
                                         properties: dict | None = None) -> DataFrame:
    """The browser report over every log file under ``log_path``, stored through ``url``.

    Without a URL the report goes to an in-memory embedded database, which
    only the driver's JVM sees; pass a shared database's URL on a cluster.
    """
    props = {"user": DEFAULT_REPORT_USER} if properties is None else properties
    return browser_month_report(spark, read_log_folder(spark, log_path), url, table, props)


def load_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``visit_log`` table, ``(file, line)`` as a text scan of the log folder returns it."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/visit_log.parquet")


def run_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries(load_visit_log(spark, tables_dir))


def run_visits_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_by_country(load_visit_log(spark, tables_dir))


def run_top_countries_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries_approx(load_visit_log(spark, tables_dir))


def run_distinct_visitors_by_country_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_visitors_by_country_approx(load_visit_log(spark, tables_dir))


def run_visit_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store visits and malformed lines as two tables; return the stored visits."""
    folder = scratch_path(spark, "visit-log")
    lines = load_visit_log(spark, tables_dir)
    parse_log_to_tables(lines, f"{folder}/visits", f"{folder}/quarantine")
    return spark.read.schema(visit_log_parse(lines).schema).parquet(f"{folder}/visits")


def run_visit_log_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the recovered visits as a table that can be read together with the parsed ones; return its rows."""
    repaired, path = visit_log_repair(load_visit_log(spark, tables_dir)), scratch_path(spark, "repaired-visits")
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


def run_malformed_visit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_visit_lines(load_visit_log(spark, tables_dir))


def run_visit_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_enrichment(load_visit_log(spark, tables_dir))


def run_browser_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browser_labels(load_visit_log(spark, tables_dir))


def run_browser_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browser_month_counts(load_visit_log(spark, tables_dir))


def run_browser_year_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browser_year_month_counts(load_visit_log(spark, tables_dir))


def run_visits_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_by_month(load_visit_log(spark, tables_dir))


def run_visits_by_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_by_browser(load_visit_log(spark, tables_dir))


def run_unknown_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_user_agents(load_visit_log(spark, tables_dir))


def run_repeated_visit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_visit_lines(load_visit_log(spark, tables_dir))


def run_browser_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The browser report stored in a fresh embedded database and read back."""
    name = scratch_path(spark, "report").rsplit("/", 1)[-1].replace("-", "_")
    return browser_month_report(spark, load_visit_log(spark, tables_dir), embedded_database_url(name))


def run_ad_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_revenue_by_country(load_visit_log(spark, tables_dir))


def run_site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_report(load_visit_log(spark, tables_dir))
