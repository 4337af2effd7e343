"""Job-vacancy salary statistics.

Input rows are vacancy records with nested ``salary`` and ``address`` structs,
as a job board's JSON delivers them. The salary jobs average only the lower
bound ``salary.from``, without currency conversion, over rows whose title
matches a role's keywords and that name both a salary and a city. Repeated
fetches of one vacancy count each time unless a job says it uses the latest
snapshot (see :func:`vacancy_current`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.roles import (ADMINISTRATOR_KEYWORDS, DESIGNER_KEYWORDS, DEVELOPER_KEYWORDS,
                                   ROLE_KEYWORDS, matched_roles, title_matches)
from tally.operators.latest import latest_per_key
from tally.session import scratch_path

# Vacancy file read by the salary jobs when given no path.
DEFAULT_VACANCY_PATH = "src/main/resources/data/hh-vacs.json"

CURRENT_COLUMNS = ["id", "published_at", "name", "salary_from", "currency", "city", "archived",
                   "snapshots"]


def vacancy_fields(vacancies: DataFrame) -> DataFrame:
    """Flat view of the fields the salary jobs use; a missing struct gives NULL fields."""
    return vacancies.select(
        "id", "name", "published_at", "archived",
        F.col("salary.from").cast("bigint").alias("salary_from"),
        F.col("salary.currency").alias("currency"),
        F.col("address.city").alias("city"))


def salary_fields(vacancies: DataFrame) -> DataFrame:
    """Title, lower salary bound (any numeric type) and city: all that the salary means need."""
    return vacancies.select("name", F.col("salary.from").alias("salary_from"),
                            F.col("address.city").alias("city"))


def _counting(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("salary_from").isNotNull() & F.col("city").isNotNull())


def salary_by_city(vacancies: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Mean ``salary.from`` per city of the vacancies whose title matches ``keywords``.

    Ordered by mean salary descending, then city. The nested-field null checks
    and the title match are pushed into the scan's filter, and the mean is
    computed as a partial then final aggregate around one shuffle.
    """
    flat = salary_fields(vacancies)
    matching = _counting(flat).where(title_matches(F.col("name"), keywords))
    return (matching.groupBy("city").agg(F.avg("salary_from").alias("avg_salary"))
            .orderBy(F.desc("avg_salary"), F.asc("city")))


def developer_salary_by_city(vacancies: DataFrame,
                             keywords: Sequence[str] = DEVELOPER_KEYWORDS) -> DataFrame:
    """Mean lower salary bound of developer vacancies per city, highest first."""
    return salary_by_city(vacancies, keywords)


def designer_salary_by_city(vacancies: DataFrame,
                            keywords: Sequence[str] = DESIGNER_KEYWORDS) -> DataFrame:
    """Mean lower salary bound of designer vacancies per city, highest first."""
    return salary_by_city(vacancies, keywords)


def administrator_salary_by_city(vacancies: DataFrame,
                                 keywords: Sequence[str] = ADMINISTRATOR_KEYWORDS) -> DataFrame:
    """Mean lower salary bound of administrator vacancies per city, highest first."""
    return salary_by_city(vacancies, keywords)


def _role_rows(flat: DataFrame, roles: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per input row and role it matches (a row may match several roles)."""
    return flat.withColumn("role", F.explode(matched_roles(F.col("name"), roles)))


def vacancy_role_matches(vacancies: DataFrame,
                         roles: Mapping[str, Sequence[str]] = ROLE_KEYWORDS) -> DataFrame:
    """Each vacancy row with every role its title matches, before salary or city filters."""
    return _role_rows(vacancy_fields(vacancies), roles).select(
        "id", "name", "role", "salary_from", "city")


def _salary_by_role_and_city(flat: DataFrame, roles: Mapping[str, Sequence[str]]) -> DataFrame:
    return (_role_rows(_counting(flat), roles)
            .groupBy("role", "city")
            .agg(F.avg("salary_from").alias("avg_salary"), F.count(F.lit(1)).alias("vacancies")))


def salary_by_role_and_city(vacancies: DataFrame,
                            roles: Mapping[str, Sequence[str]] = ROLE_KEYWORDS) -> DataFrame:
    """Mean ``salary.from`` and row count per role and city for all roles in one scan.

    Instead of one scan per role, each row is expanded into the roles it
    matches and a single aggregation groups by role and city.
    """
    return _salary_by_role_and_city(vacancy_fields(vacancies), roles)


def salary_median_by_role_city_approx(vacancies: DataFrame,
                                      roles: Mapping[str, Sequence[str]] = ROLE_KEYWORDS,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median ``salary.from`` per role and city, robust to absurd salaries.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its rank
    error is at most n/``accuracy`` and groups smaller than ``accuracy`` get the
    exact lower median.
    """
    return (_role_rows(_counting(vacancy_fields(vacancies)), roles)
            .groupBy("role", "city")
            .agg(F.percentile_approx("salary_from", 0.5, accuracy).cast("bigint")
                 .alias("median_estimate")))


def vacancy_current(vacancies: DataFrame) -> DataFrame:
    """Latest snapshot of every vacancy id, with the number of snapshots seen.

    The winner has the latest ``published_at``; ties go to the larger
    ``salary.from``, then ``address.city``, then ``name``, NULLs lowest.
    """
    flat = vacancy_fields(vacancies)
    return latest_per_key(
        flat, keys=["id"],
        order=["published_at", "salary_from", "city", "name", "currency", "archived"],
        count_as="snapshots").select(*CURRENT_COLUMNS)


def vacancy_salary_history(vacancies: DataFrame) -> DataFrame:
    """Which lower salary bound each vacancy offered from when to when.

    Successive snapshots of an id with the same ``salary.from``, NULL included, make one period.
    It starts with its first snapshot and ends where the next one starts; the last has no
    end. Of snapshots taken at the same time only the largest bound counts. Currency is ignored.
    Repeated snapshots are combined before the shuffle that puts an id's snapshots in order.
    """
    snapshots = (vacancies.groupBy("id", "published_at")
                 .agg(F.max(F.col("salary.from").cast("bigint")).alias("salary_from")))
    in_order = Window.partitionBy("id").orderBy("published_at")
    changed = (F.lag("published_at").over(in_order).isNull()
               | ~F.col("salary_from").eqNullSafe(F.lag("salary_from").over(in_order)))
    periods = snapshots.withColumn("changed", changed).where("changed")
    return periods.select("id", "salary_from", F.col("published_at").alias("valid_from"),
                          F.lead("published_at").over(in_order).alias("valid_to"))


def city_pay_index(vacancies: DataFrame, currency: str = "RUR") -> DataFrame:
    """How far each city pays above or below the whole market for the same job titles; 1 is the market's level.

    Each vacancy counts once, by its latest snapshot, if it states a city, a title and a lower
    bound in ``currency``. Its distance is that of its logarithm from the mean of all with
    the same title, whose case and spacing don't matter; ``pay_index`` is the mean distance, as a factor.

    Vacancies are added up by city and title first, so a title or city that a large share
    of them has is one row per partner when the titles' means are joined.
    """
    current = vacancy_current(vacancies).where(
        (F.col("salary_from") > 0) & (F.col("currency") == currency) & F.col("city").isNotNull() & F.col("name").isNotNull())
    title = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    cells = current.groupBy("city", title.alias("title")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("salary_from")).alias("total"))
    market = cells.groupBy("title").agg((F.sum("total") / F.sum("n")).alias("mean"))
    return cells.join(market, "title").groupBy("city").agg(
        F.sum("n").alias("vacancies"),
        F.exp(F.sum(F.col("total") - F.col("n") * F.col("mean")) / F.sum("n")).alias("pay_index"))


def salary_by_role_and_city_current(vacancies: DataFrame,
                                    roles: Mapping[str, Sequence[str]] = ROLE_KEYWORDS) -> DataFrame:
    """Mean ``salary.from`` per role and city, counting each vacancy once by its latest snapshot."""
    return _salary_by_role_and_city(vacancy_current(vacancies), roles)


def salary_by_city_sql(vacancies: DataFrame, keywords: Sequence[str],
                       view: str = "vacancies") -> DataFrame:
    """:func:`salary_by_city` written as SQL over a temporary view of ``vacancies``.

    Keywords are passed as named parameters, never spliced into the text;
    Catalyst turns each ``LIKE '%k%'`` into a substring test, so the plan equals
    the DataFrame version's.
    """
    vacancies.createOrReplaceTempView(view)
    args = {f"k{i}": f"%{k.upper()}%" for i, k in enumerate(keywords)}
    match = " OR ".join(f"upper(name) LIKE :k{i}" for i in range(len(keywords))) or "FALSE"
    return vacancies.sparkSession.sql(f"""
        SELECT address.city AS city, avg(salary.`from`) AS avg_salary
        FROM {view}
        WHERE salary.`from` IS NOT NULL AND address.city IS NOT NULL AND ({match})
        GROUP BY address.city
        ORDER BY avg_salary DESC, city ASC""", args=args)


# --------------------------------------------------------------------------- jobs


def salary_by_city_from_json(spark: SparkSession, path: str = DEFAULT_VACANCY_PATH,
                             keywords: Sequence[str] = DEVELOPER_KEYWORDS) -> DataFrame:
    """Salary-by-city job over vacancy JSON lines, with the nested schema inferred."""
    from tally.sources.json_lines import read_vacancies_json
    return salary_by_city(read_vacancies_json(spark, path), keywords)


def write_vacancy_current(current: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the current rows at ``path`` as Parquet, clustered by ``id``.

    Rows are hash-partitioned and sorted by ``id`` so each file covers a slice
    of ids and Parquet min/max statistics let lookups by id skip files.
    """
    current.repartition("id").sortWithinPartitions("id").write.mode(mode).parquet(path)


def load_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/vacancies.parquet")


def run_developer_salary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return developer_salary_by_city(load_vacancies(spark, tables_dir))


def run_designer_salary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return designer_salary_by_city(load_vacancies(spark, tables_dir))


def run_administrator_salary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return administrator_salary_by_city(load_vacancies(spark, tables_dir))


def run_salary_by_role_and_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by_role_and_city(load_vacancies(spark, tables_dir))


def run_vacancy_role_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancy_role_matches(load_vacancies(spark, tables_dir))


def run_vacancy_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the latest snapshot of each vacancy as a new table and return its rows."""
    current, path = vacancy_current(load_vacancies(spark, tables_dir)), scratch_path(spark, "vacancies")
    write_vacancy_current(current, path)
    return spark.read.schema(current.schema).parquet(path)


def run_salary_by_role_and_city_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by_role_and_city_current(load_vacancies(spark, tables_dir))


def run_salary_median_by_role_city_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_median_by_role_city_approx(load_vacancies(spark, tables_dir))


def run_vacancy_salary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancy_salary_history(load_vacancies(spark, tables_dir))


def run_city_pay_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_pay_index(load_vacancies(spark, tables_dir))
