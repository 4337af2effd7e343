"""Tag suggestions for questions, from the words that go with each tag.

The model is a table of (word, tag) pairs that occur together far more often than chance
explains. A question's score for a tag is the logarithm of the tag's share of all other
questions, plus the weights of the question's words that speak for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.broadcast import broadcast_if_small
from tally.plans.answers import QUESTION, distinct_tags, load_posts
from tally.session import checkpoint_root

DEFAULT_SUGGESTIONS = 5
FOLDS = 4
LEAST_EVIDENCE = 12.0  # in nats: by chance, fewer than one pair in 100,000 has so much
PRIOR_WORDS = 5.0      # keeps the weight of a rarely seen pair low


def question_words(title: Column, body: Column) -> Column:
    """Distinct hashed words of a question, without its HTML markup and whatever their case."""
    body = F.regexp_replace(F.coalesce(body, F.lit("")), "<[^>]*>", " ")
    text = F.lower(F.concat_ws(" ", title, body))
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}][\p{L}\p{N}+#.-]*"), 0),
                                        lambda word: F.xxhash64(F.rtrim(word, F.lit(".-")))))


def _by_fold(folds: int) -> list[Column]:
    """Number of rows of each fold, as one column per fold."""
    return [F.count_if(F.col("fold") == f).alias(f"n{f}") for f in range(folds)]


def word_tag_weights(questions: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``fold``, ``word``, ``tag``, ``weight``: pairs tied together in the questions of all other folds.

    ``questions`` has ``fold``, ``words`` and ``tags``. Counts are kept per fold and
    subtracted from the total, so one pass over the questions serves all folds.
    """
    tagged = questions.where(F.size("tags") > 0)
    counted = lambda rows, *keys: rows.groupBy(*keys).agg(*_by_fold(folds))
    sizes = tagged.agg(*_by_fold(folds)).first()
    all_but = lambda row, f: sum(row[f"n{g}"] for g in range(folds) if g != f)
    words = counted(tagged.select("fold", F.explode("words").alias("word")), "word")
    tags = counted(tagged.select("fold", F.explode("tags").alias("tag")), "tag")
    pairs = counted(tagged.select("fold", F.explode("tags").alias("tag"), "words")
                    .select("fold", "tag", F.explode("words").alias("word")), "word", "tag")
    # A pair seen once is never evidence; most pairs are, and leave here.
    pairs = pairs.where(sum(F.col(f"n{f}") for f in range(folds)) > 1)
    outside = lambda name: F.array(*[all_but({f"n{g}": F.col(f"n{g}") for g in range(folds)}, f)
                                     for f in range(folds)]).alias(name)
    joined = (pairs.select("word", "tag", outside("both"))
              .join(broadcast_if_small(tags.select("tag", outside("tag_count"))), "tag")
              .join(words.select("word", outside("word_count")), "word"))
    total = F.array(*[F.lit(float(all_but(sizes, f))) for f in range(folds)])
    rows = joined.select("word", "tag", F.posexplode(F.arrays_zip("both", "tag_count", "word_count", total.alias("total"))))
    both, expected = F.col("col.both"), F.col("col.word_count") * F.col("col.tag_count") / F.col("col.total")
    evidence = both * F.log(both / expected) - (both - expected)
    share = F.col("col.tag_count") / F.col("col.total")
    weight = F.log((both + PRIOR_WORDS * share) / (F.col("col.word_count") + PRIOR_WORDS) / share)
    return (rows.where((both > 1) & (both > expected)).where(evidence >= LEAST_EVIDENCE)
            .select(F.col("pos").alias("fold"), "word", "tag", weight.alias("weight")).where("weight > 0"))


def question_tag_suggestions(posts: DataFrame, k: int = DEFAULT_SUGGESTIONS, folds: int = FOLDS) -> DataFrame:
    """``post_id``, ``rank``, ``tag`` and ``score``: the ``k`` best tags of every question, tagged or not.

    A question's own tags never influence its suggestions: the weights of words come from
    questions of other folds, and each tag's share is taken without the question itself. So
    only tags of other questions are suggested, and fewer than ``k`` only where there are no
    more. Where no word speaks for any tag, the most frequent tags are suggested.
    """
    checkpoint_root(posts.sparkSession)
    questions = (posts.where(F.col("_PostTypeId") == QUESTION)
                 .select(F.col("_Id").alias("post_id"), F.coalesce(distinct_tags(), F.array().cast("array<string>")).alias("tags"),
                         question_words(F.col("_Title"), F.col("_Body")).alias("words"),
                         F.pmod(F.xxhash64("_Id"), F.lit(folds)).cast("int").alias("fold"))
                 .checkpoint(eager=True))
    carried = (questions.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))
               .checkpoint(eager=True))
    facts = questions.agg(F.count_if(F.size("tags") > 0).alias("tagged"), F.max(F.size("tags")).alias("most")).first()
    # Without a question's own tags, its k most frequent ones are among so many.
    frequent = [(r.tag, r.questions) for r in
                carried.orderBy(F.desc("questions"), "tag").limit(k + (facts.most or 0)).collect()]
    own = lambda tag: F.array_contains("tags", tag).cast("int")
    others = F.greatest(F.lit(facts.tagged) - (F.size("tags") > 0).cast("int"), F.lit(1))
    scored = lambda tag, count, weight: F.struct((weight + F.log((count - own(tag)) / others)).alias("score"), tag.alias("tag"))

    # The weights are few beside the words; both are joined by word and fold.
    weights = broadcast_if_small(word_tag_weights(questions, folds).join(carried, "tag").checkpoint(eager=True))
    spoken_for = (questions.select("post_id", "fold", F.explode("words").alias("word")).join(weights, ["fold", "word"])
                  .groupBy("post_id", "tag").agg(F.sum("weight").alias("weight"), F.first("questions").alias("questions"))
                  .groupBy("post_id").agg(F.collect_list(F.struct("tag", "questions", "weight")).alias("found")))
    found = F.coalesce("found", F.array().cast("array<struct<tag:string,questions:bigint,weight:double>>"))
    popular = F.array(*[F.struct(F.lit(tag).alias("tag"), F.lit(n).cast("bigint").alias("questions")) for tag, n in frequent]) \
        .cast("array<struct<tag:string,questions:bigint>>")
    known = lambda t: t["questions"] > own(t["tag"])
    by_words = F.transform(F.filter("found", known), lambda t: scored(t["tag"], t["questions"], t["weight"]))
    by_share = F.transform(F.filter(popular, lambda t: known(t) & ~F.array_contains(F.col("found.tag"), t["tag"])),
                           lambda t: scored(t["tag"], t["questions"], F.lit(0.0)))
    better = lambda a, b: (F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
                           .when(a["tag"] < b["tag"], -1).when(a["tag"] > b["tag"], 1).otherwise(0))
    best = F.slice(F.array_sort(F.concat(by_words, by_share), better), 1, k)
    return (questions.select("post_id", "tags").join(spoken_for, "post_id", "left").withColumn("found", found)
            .select("post_id", F.posexplode(best).alias("place", "best"))
            .select("post_id", (F.col("place") + 1).alias("rank"), F.col("best.tag").alias("tag"), F.col("best.score").alias("score")))


# --------------------------------------------------------------------------- jobs


def run_question_tag_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_tag_suggestions(load_posts(spark, tables_dir))
