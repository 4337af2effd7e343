"""Readers for records delivered as JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Nested schema of vacancy records as the job board delivers them; streaming
# reads need it declared up front.
VACANCY_SCHEMA = (
    "id string, name string, "
    "salary struct<`from`: bigint, `to`: bigint, currency: string, gross: boolean>, "
    "address struct<city: string, street: string, building: string, lat: double, lng: double>, "
    "area struct<id: string, name: string>, employer struct<id: string, name: string>, "
    "published_at timestamp, archived boolean, "
    "snippet struct<requirement: string, responsibility: string>, alternate_url string")

# Schema the tag jobs bind post records to; every other attribute is ignored.
POST_SCHEMA = "_Id string, _Tags string"


def read_vacancies_json(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Vacancy records with their nested schema inferred from the text.

    Inference reads the input once more; on very large inputs pass a
    ``sampling_ratio`` below 1, or give the schema explicitly with
    ``spark.read.schema(...)``, to skip most of that pass.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def _field_type(schema: StructType, dotted: str) -> DataType | None:
    current: DataType = schema
    for part in dotted.split("."):
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def nested_or_null(df: DataFrame, dotted: str, cast: str) -> Column:
    """``dotted`` cast to ``cast``, or a NULL of that type when the inferred schema lacks it."""
    if _field_type(df.schema, dotted) is None:
        return F.lit(None).cast(cast)
    return F.col(dotted).cast(cast)


def vacancy_scan_fields(vacancies: DataFrame) -> DataFrame:
    """The fields the salary jobs use, NULL where a record or the whole input lacks them."""
    return vacancies.select(
        nested_or_null(vacancies, "id", "string").alias("id"),
        nested_or_null(vacancies, "name", "string").alias("name"),
        nested_or_null(vacancies, "salary.from", "bigint").alias("salary_from"),
        nested_or_null(vacancies, "salary.to", "bigint").alias("salary_to"),
        nested_or_null(vacancies, "salary.currency", "string").alias("currency"),
        nested_or_null(vacancies, "address.city", "string").alias("city"))


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Post records bound to the two-field schema ``_Id string, _Tags string``.

    A numeric ``_Id`` is kept as its decimal text; fields outside the schema are
    never materialised.
    """
    return spark.read.schema(POST_SCHEMA).json(path)


def posts_with_tags(posts: DataFrame) -> DataFrame:
    """``(post_id, tags)`` of the posts that carry a tag string."""
    return (posts.where(F.col("_Tags").isNotNull())
            .select(F.col("_Id").alias("post_id"), F.col("_Tags").alias("tags")))


def read_vacancies_stream(spark: SparkSession, path: str, fmt: str = "json",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming vacancy records from fetch files arriving in ``path``, with the declared schema."""
    reader = spark.readStream.schema(VACANCY_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
