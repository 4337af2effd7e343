"""Whole question threads as documents, and the standing of authors across the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.tags import extract_tags
from tally.plans.answers import ANSWER, QUESTION, load_posts
from tally.session import checkpoint_root, scratch_path

DAMPING = 0.85
TOLERANCE = 1e-5       # largest relative change of a score in the last step
STEPS_PER_CHECK = 5


def question_threads(posts: DataFrame) -> DataFrame:
    """One document per question: ``post_id``, ``title``, ``body``, ``tags`` and ``answers``.

    The accepted answer comes first, then the others from highest to lowest score; ties go
    to the smaller id. A question without tags or answers has empty lists. An answer is
    part of the question that it names as its parent, whatever the site's own counts say.
    """
    answers = (posts.where((F.col("_PostTypeId") == ANSWER) & F.col("_ParentId").isNotNull())
               .groupBy(F.col("_ParentId").alias("question"))
               .agg(F.collect_list(F.struct("_Id", "_Score", "_OwnerUserId", "_Body")).alias("found")))
    questions = posts.where(F.col("_PostTypeId") == QUESTION).select(
        F.col("_Id").alias("post_id"), F.col("_Title").alias("title"), F.col("_Body").alias("body"),
        F.coalesce(extract_tags(F.col("_Tags")), F.array().cast("array<string>")).alias("tags"), "_AcceptedAnswerId")
    accepted = lambda a: F.coalesce(a["_Id"] == F.col("_AcceptedAnswerId"), F.lit(False))
    # Structs sort by their fields from left to right.
    placed = F.sort_array(F.transform("found", lambda a: F.struct(
        (~accepted(a)).alias("later"), (-a["_Score"]).alias("below"), a["_Id"].alias("answer_id"), a.alias("post"))))
    listed = F.transform(placed, lambda a: F.struct(
        a["answer_id"].alias("answer_id"), (~a["later"]).alias("accepted"), a["post"]["_Score"].alias("score"),
        a["post"]["_OwnerUserId"].alias("user_id"), a["post"]["_Body"].alias("body")))
    none = F.array().cast("array<struct<answer_id:bigint,accepted:boolean,score:bigint,user_id:bigint,body:string>>")
    return questions.join(answers, F.col("post_id") == F.col("question"), "left").select(
        "post_id", "title", "body", "tags", F.coalesce(listed, none).alias("answers"))


def _next_scores(scores: DataFrame, links: DataFrame, authors: DataFrame) -> DataFrame:
    """Scores after one step. All joins are shuffled: a broadcast would pass all scores through the driver each time."""
    passed = (links.join(scores.hint("merge"), F.col("asker") == F.col("user_id"))
              .groupBy("answerer").agg(F.sum(F.col("part") * F.col("score")).alias("gained")))
    return authors.join(passed.hint("merge"), F.col("user_id") == F.col("answerer"), "left").select(
        "user_id", "answers", (1 + F.coalesce("gained", F.lit(0.0))).alias("score"))


def expert_rank(posts: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``user_id``, number of ``answers`` and ``score`` of all authors who ask or answer each other.

    Each answer passes on a part of the asker's score to the answerer: askers share ``damping`` of
    their score among the answers they received, and the rest of all scores, with those of authors who
    received none, is spread evenly. Scores sum to 1. Answers to one's own question and posts without
    an author don't count.

    Scores are first found up to a common factor, which needs no sum over all authors in each
    step. A step joins scores with the links, counted once per pair of authors; every
    few steps the scores are checkpointed and compared with those of the step before.
    """
    checkpoint_root(posts.sparkSession)
    questions = posts.where((F.col("_PostTypeId") == QUESTION) & F.col("_OwnerUserId").isNotNull()).select(
        F.col("_Id").alias("question"), F.col("_OwnerUserId").alias("asker"))
    answers = posts.where((F.col("_PostTypeId") == ANSWER) & F.col("_OwnerUserId").isNotNull()).select(
        F.col("_ParentId").alias("question"), F.col("_OwnerUserId").alias("answerer"))
    pairs = (answers.join(questions, "question").where("asker <> answerer")
             .groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    received = pairs.groupBy(F.col("asker").alias("receiver")).agg(F.sum("n").alias("received"))
    links = pairs.join(received, F.col("asker") == F.col("receiver")).select(
        "asker", "answerer", (damping * F.col("n") / F.col("received")).alias("part")).checkpoint(eager=True)
    authors = (pairs.select(F.col("answerer").alias("user_id"), "n")
               .union(pairs.select("asker", F.lit(0).cast("long"))).groupBy("user_id").agg(F.sum("n").alias("answers"))
               .checkpoint(eager=True))

    scores = authors.withColumn("score", F.lit(1.0))
    while True:
        for _ in range(STEPS_PER_CHECK - 1):
            scores = _next_scores(scores, links, authors)
        before = scores.checkpoint(eager=True)
        scores = _next_scores(before, links, authors).checkpoint(eager=True)
        change = scores.join(before.select("user_id", F.col("score").alias("old")).hint("merge"), "user_id").agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("change"), F.sum("score").alias("total")).first()
        if (change["change"] or 0.0) <= tolerance:
            return scores.select("user_id", "answers", (F.col("score") / F.lit(change["total"])).alias("score"))


# --------------------------------------------------------------------------- jobs


def write_question_threads(threads: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the documents as JSON lines, the form in which a search index takes them."""
    threads.write.mode(mode).json(path)


def run_question_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all threads as JSON lines and return the stored documents."""
    threads, path = question_threads(load_posts(spark, tables_dir)), scratch_path(spark, "threads")
    write_question_threads(threads, path)
    stored = spark.read.schema(threads.schema).json(path)
    return stored


def run_expert_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expert_rank(load_posts(spark, tables_dir))
