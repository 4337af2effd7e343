"""Salary estimates for vacancies, learned from those that state one.

A linear regression predicts the logarithm of the lower salary bound from the words of the
title and the requirements, the city, the region and the employer. Some stated salaries are
absurd (1, or 999999999); the fit sees them as the nearest plausible ones.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.latest import latest_per_key
from tally.plans.vacancies import load_vacancies
from tally.session import checkpoint_root

CURRENCY = "RUR"
FOLDS = 5
FEATURES = 1 << 15
LEAST_TRAINING_ROWS = 100  # below, the mean of the other salaries is the estimate
PRIOR_ROWS = 20            # a feature needs about so many vacancies to count for half of its effect
PLAUSIBLE_FACTOR = 8.0     # plausible salaries are at most so many times the median, or its inverse
STEPS = 15                 # the strong prior lets the fit converge in few steps


def _words(text: Column) -> Column:
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), "<[^>]*>", " ")
    return F.regexp_extract_all(F.lower(plain), F.lit(r"[\p{L}\p{N}+#]+"), 0)


def described_vacancies(vacancies: DataFrame) -> DataFrame:
    """``id``, ``stated_salary`` and ``terms`` of the latest snapshot of each vacancy.

    A salary counts as stated if its lower bound is above zero and in ``CURRENCY``. Terms
    tell the fields apart, so a city and an employer of the same name differ.
    """
    flat = vacancies.select(
        "id", "published_at", F.col("salary.from").cast("bigint").alias("salary_from"),
        F.col("address.city").alias("city"), "name", F.col("salary.currency").alias("currency"),
        F.col("area.name").alias("area"), F.col("employer.id").alias("employer"),
        F.col("snippet.requirement").alias("requirement"))
    current = latest_per_key(flat, ["id"], flat.columns[1:])
    stated = F.when((F.col("salary_from") > 0) & (F.col("currency") == CURRENCY), F.col("salary_from"))
    marked = lambda mark, terms: F.transform(terms, lambda term: F.concat(F.lit(mark), term))
    known = F.filter(F.array(F.concat(F.lit("city "), F.lower(F.trim("city"))), F.concat(F.lit("area "), "area"),
                             F.concat(F.lit("employer "), "employer")), lambda term: term.isNotNull())
    terms = F.array_distinct(F.concat(known, marked("title ", _words(F.col("name"))),
                                      marked("needs ", _words(F.col("requirement")))))
    return current.select("id", stated.alias("stated_salary"), terms.alias("terms"))


def vacancy_salary_estimates(vacancies: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``id``, ``stated_salary`` and ``estimate`` of every vacancy, by its latest snapshot.

    Vacancies are dealt into ``folds`` by id, and those of a fold are estimated by a model of
    the other folds. So no vacancy's salary influences its own estimate. With few
    salaries to learn from, the estimate is the geometric mean of all other vacancies'
    salaries; it is NULL only where no other vacancy states one.

    The described vacancies are checkpointed once and read by all fits. Each step of a fit
    sums one gradient of ``FEATURES`` numbers per task.
    """
    checkpoint_root(vacancies.sparkSession)
    described = described_vacancies(vacancies)
    hashed = HashingTF(inputCol="terms", outputCol="counts", numFeatures=FEATURES, binary=True).transform(described)
    # Of unit length, so that a title of thousands of words moves the estimate no further than a short one.
    rows = (Normalizer(inputCol="counts", outputCol="features").transform(hashed)
            .select("id", "stated_salary", "features", F.log(F.col("stated_salary").cast("double")).alias("label"),
                    F.pmod(F.xxhash64("id"), F.lit(folds)).alias("fold"))
            .checkpoint(eager=True))
    sums = {r.fold: r for r in rows.groupBy("fold").agg(F.count("label").alias("n"), F.sum("label").alias("total")).collect()}
    stated = sum(r.n for r in sums.values())
    total = sum(r.total or 0.0 for r in sums.values())
    own = F.coalesce("label", F.lit(0.0))
    others = F.lit(stated) - F.col("label").isNotNull().cast("int")
    # Rounded, since the sum still holds the rounding error of the vacancy's own salary.
    mean_of_others = F.when(others > 0, F.round((F.lit(total) - own) / F.greatest(others, F.lit(1)), 9))
    found = None
    for fold in range(folds):
        held_out = rows.where(F.col("fold") == fold)
        known = stated - (sums[fold].n if fold in sums else 0)
        if known >= LEAST_TRAINING_ROWS:
            # All that the fit knows, the median too, comes from the other folds.
            learned = rows.where((F.col("fold") != fold) & F.col("label").isNotNull())
            middle = learned.agg(F.percentile_approx("label", 0.5)).first()[0]
            distance, most = F.col("label") - middle, math.log(PLAUSIBLE_FACTOR)
            fit = LinearRegression(regParam=PRIOR_ROWS / known, standardization=False, solver="l-bfgs", maxIter=STEPS)
            model = fit.fit(learned.withColumn("label", F.greatest(F.least(distance, F.lit(most)), F.lit(-most))))
            estimated = model.transform(held_out).withColumn("prediction", F.col("prediction") + middle)
        else:
            estimated = held_out.withColumn("prediction", mean_of_others)
        part = estimated.select("id", "stated_salary", F.exp("prediction").alias("estimate"))
        found = part if found is None else found.unionByName(part)
    return found


# --------------------------------------------------------------------------- jobs


def run_vacancy_salary_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancy_salary_estimates(load_vacancies(spark, tables_dir))
