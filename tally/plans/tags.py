"""Post tags and post-tag affinity by matrix factorisation.

Posts carry a tag string such as ``<scala><apache-spark>``. Tags are read with
:func:`tally.functions.tags.extract_tags`: brackets, case, inner spaces and
repeats are kept, and a post type never matters.

The affinity model is an explicit-feedback alternating-least-squares
factorisation of the post-by-tag matrix with one rating of 1.0 per tag
occurrence. Scoring the very pairs it was trained on shows how well each post's
tags are reconstructed, so scores sit just under 1.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.tags import extract_tags, has_tag
from tally.operators.broadcast import broadcast_if_small
from tally.operators.dense_ids import dense_ids
from tally.operators.topk import top_k
from tally.session import checkpoint_root, scratch_path
from tally.sources.json_lines import posts_with_tags, read_posts_json

# Post file read by the affinity job when given no path.
DEFAULT_POST_PATH = "src/main/resources/data/stack-overflow-snippet.json"
DEFAULT_TOP_K = 10

# Factorisation settings: rank 50, 10 iterations, regularisation 0.01.
RANK = 50
MAX_ITER = 10
REG_PARAM = 0.01
SEED = 42
# ALS checkpoints the tag factors every this many iterations, so a lost
# executor replays at most that many; tag factors are small, so this is cheap.
CHECKPOINT_EVERY = 2

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per tag occurrence: ``(post_id, position, tag)``; ``position`` is 0-based."""
    return posts.select(F.col("_Id").try_cast("bigint").alias("post_id"),
                        F.posexplode(extract_tags(F.col("_Tags"))).alias("position", "tag"))


def tag_dictionary(posts: DataFrame) -> DataFrame:
    """Every distinct tag with ``tag_id``, its 0-based rank in code-point order.

    Ids are dense (0 to n-1), collision-free and stable for a given set of posts.
    """
    return dense_ids(post_tags(posts), "tag", "tag_id")


def _interactions(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    return (occurrences.join(broadcast_if_small(dictionary), "tag")
            .select("post_id", "tag_id", "tag", F.lit(1.0).alias("rating")))


def tag_interactions(posts: DataFrame) -> DataFrame:
    """Training rows ``(post_id, tag_id, rating = 1.0)``, one per tag occurrence."""
    return _interactions(post_tags(posts), tag_dictionary(posts)).select(
        "post_id", "tag_id", "rating")


def top_tags(posts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` tags carried by the most posts, by posts descending then tag.

    A repeat inside one post is removed by ``array_distinct`` before the explode,
    so the only shuffle is the partially aggregated count per tag.
    """
    per_post = posts.select(F.explode(F.array_distinct(extract_tags(F.col("_Tags")))).alias("tag"))
    counts = per_post.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    return top_k(counts, k, [F.desc("posts"), F.asc("tag")])


def unparsed_tag_posts(posts: DataFrame) -> DataFrame:
    """Posts with a tag string from which no tag can be read (e.g. ``|a|b|``, ``<>``, empty)."""
    return (posts.where(F.col("_Tags").isNotNull() & ~has_tag(F.col("_Tags")))
            .select(F.col("_Id").try_cast("bigint").alias("post_id"), F.col("_Tags").alias("tags")))


# --------------------------------------------------------------------------- the model


class TagModel:
    """A fitted post-by-tag factorisation with the inputs it was trained on.

    ``interactions`` holds ``(post_id, post_index, tag_id, tag, rating)``; it is
    checkpointed so training and scoring read the same rows without recomputing
    the tag extraction.
    """

    def __init__(self, model: ALSModel, interactions: DataFrame, dictionary: DataFrame):
        self.model = model
        self.interactions = interactions
        self.dictionary = dictionary

    def tag_factors(self) -> DataFrame:
        """``(tag, tag_id, features)`` for every tag."""
        items = self.model.itemFactors.select(F.col("id").alias("tag_id"), "features")
        return self.dictionary.join(items, "tag_id").select("tag", "tag_id", "features")

    def scored_pairs(self) -> DataFrame:
        """Every trained occurrence with its predicted rating ``score`` (DOUBLE).

        The score is the dot product of the post's and the tag's factors,
        computed with built-in array functions. Tag factors are broadcast when
        the vocabulary is small enough, so a tag carried by a large share of
        posts never concentrates in one shuffle partition.
        """
        users = self.model.userFactors.select(F.col("id").alias("post_index"),
                                              F.col("features").alias("post_features"))
        items = self.model.itemFactors.select(F.col("id").alias("tag_id"),
                                              F.col("features").alias("tag_features"))
        dot = F.aggregate(F.zip_with("post_features", "tag_features", lambda a, b: a * b),
                          F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
        return (self.interactions.join(users, "post_index")
                .join(broadcast_if_small(items), "tag_id")
                .select("post_id", "tag_id", "tag", "rating", dot.alias("score")))


def _post_index(occurrences: DataFrame, lo, hi) -> DataFrame:
    """Adds the 32-bit ``post_index`` ALS needs: the id itself when every id fits, else a dense id."""
    if lo is None or (lo >= _INT_MIN and hi <= _INT_MAX):
        return occurrences.withColumn("post_index", F.col("post_id").cast("int"))
    ids = dense_ids(occurrences, "post_id", "post_index")
    return occurrences.join(ids, "post_id")


def _block_counts(spark: SparkSession, n_tags: int, num_blocks: int | None) -> tuple[int, int]:
    """Post and tag block counts for ALS.

    ALS runs one task per block in every half-iteration, so the library default
    of ten blocks would cap a cluster at ten tasks. Without ``num_blocks`` the
    post side gets one block per core of the session; the tag side gets as many,
    but never more than there are tags.
    """
    if num_blocks is None:
        num_blocks = spark.sparkContext.defaultParallelism
    num_blocks = max(1, int(num_blocks))
    return num_blocks, max(1, min(num_blocks, n_tags))


def fit_tag_model(posts: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER,
                  reg_param: float = REG_PARAM, seed: int = SEED,
                  num_blocks: int | None = None) -> TagModel:
    """Train the post-by-tag factorisation once.

    ``posts`` needs ``_Id`` and ``_Tags``. Posts whose ``_Id`` is not an integer
    are dropped (they cannot index a matrix row). ``num_blocks`` sets how many
    post blocks (and, at most, tag blocks) ALS splits the matrix into; by
    default one per core of the session.
    """
    spark = posts.sparkSession
    checkpoint_root(spark)
    occurrences = post_tags(posts).where(F.col("post_id").isNotNull())
    dictionary = tag_dictionary(posts)
    # Checkpoint first, so the id-range check and training read the stored rows
    # instead of extracting tags again.
    stored = _interactions(occurrences, dictionary).checkpoint(eager=True)
    # Tag ids are dense from 0, so the largest one plus one counts the tags.
    bounds = stored.agg(F.min("post_id").alias("lo"), F.max("post_id").alias("hi"),
                        F.max("tag_id").alias("top_tag")).first()
    interactions = _post_index(stored, bounds.lo, bounds.hi)
    n_tags = 0 if bounds.top_tag is None else bounds.top_tag + 1
    post_blocks, tag_blocks = _block_counts(spark, n_tags, num_blocks)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, implicitPrefs=False,
              userCol="post_index", itemCol="tag_id", ratingCol="rating",
              numUserBlocks=post_blocks, numItemBlocks=tag_blocks,
              checkpointInterval=CHECKPOINT_EVERY, coldStartStrategy="nan")
    return TagModel(als.fit(interactions), interactions, dictionary)


def tag_affinity_from_model(model: TagModel) -> DataFrame:
    """``(post_id, tag, score)`` per occurrence, by post descending, score descending, tag."""
    return (model.scored_pairs().select("post_id", "tag", "score")
            .orderBy(F.desc("post_id"), F.desc("score"), F.asc("tag")))


def tag_affinity(posts: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER,
                 reg_param: float = REG_PARAM, seed: int = SEED) -> DataFrame:
    """How strongly each post relates to each of its own tags, per tag occurrence."""
    return tag_affinity_from_model(fit_tag_model(posts, rank, max_iter, reg_param, seed))


def tag_affinity_fit_error(posts: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER,
                           reg_param: float = REG_PARAM, seed: int = SEED) -> DataFrame:
    """One row: ``pairs`` trained and ``rmse`` of (score - 1.0) over them."""
    scored = fit_tag_model(posts, rank, max_iter, reg_param, seed).scored_pairs()
    return scored.agg(F.count(F.lit(1)).alias("pairs"),
                      F.sqrt(F.avg(F.pow(F.col("score") - F.col("rating"), 2))).alias("rmse"))


def tag_factors(posts: DataFrame, model_path: str, rank: int = RANK, max_iter: int = MAX_ITER,
                reg_param: float = REG_PARAM, seed: int = SEED) -> DataFrame:
    """Fit once, save the model (post factors included) to ``model_path`` and return tag factors."""
    model = fit_tag_model(posts, rank, max_iter, reg_param, seed)
    model.model.save(model_path)
    return model.tag_factors()


def _score_chunk(users: DataFrame, tag_ids, tag_matrix, k: int) -> DataFrame:
    """Top ``k`` uncarried tags of one tag chunk for every post, scored in Arrow batches."""
    import numpy as np
    import pandas as pd

    spark = users.sparkSession
    shared = spark.sparkContext.broadcast((np.asarray(tag_ids, dtype=np.int32),
                                           np.asarray(tag_matrix, dtype=np.float32)))

    def score(batches):
        ids, matrix = shared.value
        for pdf in batches:
            for start in range(0, len(pdf), 512):
                part = pdf.iloc[start:start + 512]
                if part.empty:
                    continue
                factors = np.stack(part["features"].to_numpy()).astype(np.float32)
                scores = factors @ matrix.T
                # Exclude tags a post already carries: ids are sorted, so each
                # carried id is located by binary search, all rows at once.
                carried = [np.asarray(c if c is not None else [], dtype=np.int32)
                           for c in part["carried"]]
                rows_of = np.repeat(np.arange(len(carried)), [len(c) for c in carried])
                wanted = np.concatenate(carried) if carried else np.empty(0, np.int32)
                cols = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
                hit = ids[cols] == wanted
                scores[rows_of[hit], cols[hit]] = -np.inf
                take = min(k, scores.shape[1])
                # Of tags that tie at the cut, those with the smallest ids stay.
                cut = -np.partition(-scores, take - 1, axis=1)[:, take - 1:take]
                above, tied = scores > cut, scores == cut
                room = take - above.sum(axis=1, keepdims=True)
                best = np.nonzero(above | (tied & (np.cumsum(tied, axis=1) <= room)))[1].reshape(-1, take)
                rows = np.repeat(part["post_index"].to_numpy(), take)
                chosen = best.reshape(-1)
                values = np.take_along_axis(scores, best, axis=1).reshape(-1)
                keep = np.isfinite(values)
                yield pd.DataFrame({"post_index": rows[keep], "tag_id": ids[chosen][keep],
                                    "score": values[keep].astype(np.float64)})

    return users.mapInPandas(score, "post_index int, tag_id int, score double")


def tag_recommendations_from_model(model: TagModel, k: int = DEFAULT_TOP_K,
                                   max_broadcast_tags: int = 200_000) -> DataFrame:
    """For every post, the ``k`` best-scoring tags it does not carry yet.

    Each post's factor vector is multiplied by the tag-factor matrix inside
    ``mapInPandas`` (NumPy on Arrow batches), so no post-tag pair is ever a
    row: only each post's top ``k`` leave the task. The matrix is broadcast
    in chunks of at most ``max_broadcast_tags`` tags (each chunk's size is
    thereby bounded); with several chunks the per-chunk top lists, at most
    ``k`` per chunk and post, are merged per post. Rows are ranked by score,
    then tag id.
    """
    carried = (model.interactions.groupBy("post_index")
               .agg(F.collect_set("tag_id").alias("carried")))
    users = (model.model.userFactors.select(F.col("id").alias("post_index"), "features")
             .join(carried, "post_index", "left"))
    items = model.model.itemFactors.select(F.col("id").alias("tag_id"), "features")
    n_tags = items.count()
    chunks = max(1, -(-n_tags // max_broadcast_tags))
    tops = []
    for chunk in range(chunks):
        part = items.where(F.col("tag_id") % chunks == chunk).orderBy("tag_id").collect()
        if not part:
            continue
        tops.append(_score_chunk(users, [r.tag_id for r in part], [r.features for r in part], k))
    merged = tops[0]
    for extra in tops[1:]:
        merged = merged.unionByName(extra)
    if chunks > 1:
        merged = (merged.groupBy("post_index")
                  .agg(F.slice(F.sort_array(F.collect_list(F.struct(
                      (-F.col("score")).alias("neg"), "tag_id"))), 1, k).alias("best"))
                  .select("post_index", F.explode("best").alias("b"))
                  .select("post_index", F.col("b.tag_id").alias("tag_id"), (-F.col("b.neg")).alias("score")))
    ranked = merged.withColumn("rank", F.row_number().over(
        Window.partitionBy("post_index").orderBy(F.desc("score"), F.asc("tag_id"))))
    posts = model.interactions.select("post_index", "post_id").distinct()
    return (ranked.join(posts, "post_index").join(broadcast_if_small(model.dictionary), "tag_id")
            .select("post_id", F.col("rank").cast("int").alias("rank"), "tag", "score"))


def tag_recommendations(posts: DataFrame, k: int = DEFAULT_TOP_K, rank: int = RANK,
                        max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
                        seed: int = SEED) -> DataFrame:
    """Fit the post-by-tag model and recommend each post its ``k`` best new tags."""
    return tag_recommendations_from_model(fit_tag_model(posts, rank, max_iter, reg_param, seed), k)


# --------------------------------------------------------------------------- jobs


def tag_affinity_from_json(spark: SparkSession, path: str = DEFAULT_POST_PATH, rank: int = RANK,
                           max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
                           seed: int = SEED) -> DataFrame:
    """Affinity job over post JSON lines read with the two-field schema ``_Id, _Tags``."""
    posts = read_posts_json(spark, path).where(F.col("_Tags").isNotNull())
    return tag_affinity(posts, rank, max_iter, reg_param, seed)


def load_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/posts.parquet").select("_Id", "_Tags")


def run_post_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_tags(load_posts(spark, tables_dir))


def run_tag_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_dictionary(load_posts(spark, tables_dir))


def run_tag_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_interactions(load_posts(spark, tables_dir))


def run_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tags(load_posts(spark, tables_dir))


def run_unparsed_tag_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unparsed_tag_posts(load_posts(spark, tables_dir))


def run_tag_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_affinity(load_posts(spark, tables_dir))


def run_tag_affinity_fit_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_affinity_fit_error(load_posts(spark, tables_dir))


def run_tag_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_factors(load_posts(spark, tables_dir), scratch_path(spark, "tag-model"))


def posts_json_tags(spark: SparkSession, path: str) -> DataFrame:
    """``(post_id, tags)`` of post JSON lines read through the declared two-field schema."""
    return posts_with_tags(read_posts_json(spark, path))


def run_tag_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_recommendations(load_posts(spark, tables_dir))
