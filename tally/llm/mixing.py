"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import columns_of, free_names, quoted, stored
from tally.llm.texts import WORD_PATTERN

_ROW_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row number


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   max_repeat: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source of ``sizes``.

    Sources in ascending order (null last) take ``weights`` in turn and share
    ``share`` of all sizes. A target stops at ``max_repeat`` times its source's size
    and the excess is shared again by weight until none is above. ``share`` must not
    exceed ``max_repeat``. Each resharing is one aggregation over the sources.
    """
    n = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Ranks without a window over all sources: positions in a range-partitioned order.
    placed = (by_source.withColumn("_null", F.col("source").isNull())
              .repartitionByRange(min(n, 16), "_null", "source")
              .sortWithinPartitions("_null", "source")
              .withColumn("_id", F.monotonically_increasing_id()))
    placed = stored(placed, "source-order")
    ranks = _with_offsets(placed, [])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_rank") % len(weights)).cast("int") + 1)
    sources = stored(ranks.select("source", "source_size", weight.alias("_weight"),
                                  (F.col("source_size") * float(max_repeat)).alias("_cap")), "weights")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, capped = 0.0, -1
    while True:
        above = F.col("_cap") <= per_weight * F.col("_weight")
        found = sources.agg(F.sum(F.when(above, F.col("_cap")).otherwise(0.0)),
                            F.sum(F.when(above, 0.0).otherwise(F.col("_weight"))),
                            F.count_if(above)).first()
        if found[2] == capped or not found[1]:
            break
        per_weight, capped = (share * total - found[0]) / found[1], found[2]
    return sources.select("source", "source_size",
                          F.least("_cap", F.col("_weight") * per_weight).alias("target"))


def _with_offsets(placed: DataFrame, keys: list[str]) -> DataFrame:
    """``_rank``: 0-based position of each row within ``keys``, over all partitions.

    ``placed`` is sorted by ``keys`` over partitions and has a row position ``_id``.
    One small row per partition and key is gathered, never the rows themselves.
    """
    part = F.shiftright("_id", _ROW_BITS)
    local = placed.withColumn("_part", part).withColumn(
        "_row", F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1))
    runs = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_from"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_part", *[F.col(k).alias("_" + k) for k in keys],
                       (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_from")).alias("_offset"))
    same = [local["_part"] == runs["_part"], *[local[k].eqNullSafe(runs["_" + k]) for k in keys]]
    on = same[0]
    for condition in same[1:]:
        on = on & condition
    return local.join(runs, on).select(*[local[c] for c in placed.columns],
                                       (F.col("_row") + F.col("_offset")).alias("_rank"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeat: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``key``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``.

    A size is the number of words; a null text has none. All documents of a source
    have the same expected number of copies, target / source size. Taken from the
    largest document to the smallest, these add up to a running sum; with one random
    offset per source, a document is taken once for each whole number that the sum
    crosses at it. Neighbours in that order are about equally large, so the words taken
    come near the target; documents of over a hundredth of their source come first and
    the others' expected copies make up for what these take too much or too little.
    A source without words is not taken.

    Rows are numbered over a range-partitioned order, so one large source is spread over
    many tasks. The offset depends on ``seed`` and the source's name only, and
    ties go by ``key``, so reruns agree. Rows with equal or null keys are mixed as
    separate documents. Columns of ``docs`` other than the three named are ignored.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
                        .alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, max_repeat)
    placed = stored(sizes.repartitionByRange(n, "source", F.desc("size"), "key")
                    .sortWithinPartitions("source", F.desc("size"), "key")
                    .withColumn("_id", F.monotonically_increasing_id()), "mix-order")
    ranked = _with_offsets(placed, ["source"])
    targets = targets.withColumnRenamed("source", "_source")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = (ranked.join(targets, ranked["source"].eqNullSafe(targets["_source"]))
            .withColumn("_each", each).withColumn("_offset", offset)
            .withColumn("_large", F.col("size") * 100 > F.col("source_size")))
    # What the large documents of a source take beyond their share, its small ones make up for.
    over = F.sum(F.when(F.col("_large"), (_crossed("_each") - F.col("_each")) * F.col("size")).otherwise(0.0))
    rest = F.sum(F.when(F.col("_large"), 0).otherwise(F.col("size")))
    small = rows.groupBy("source").agg(over.alias("_over"), rest.alias("_rest")).select(
        F.col("source").alias("_source2"),
        F.when(F.col("_rest") > 0, F.col("_over") / F.col("_rest")).otherwise(0.0).alias("_less"))
    rows = rows.join(small, rows["source"].eqNullSafe(small["_source2"])).withColumn(
        "_expected", F.when(F.col("_large"), F.col("_each")).otherwise(
            F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeat)), F.col("_each") - F.col("_less")))))
    return rows.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size",
                       "target", F.least(_crossed("_expected"), F.lit(int(max_repeat))).cast("int")
                       .alias("copies"))


def _crossed(expected: str) -> Column:
    """Whole numbers that the running sum of ``expected`` copies crosses at a row."""
    upto = lambda rank: F.floor(F.col(expected) * rank + F.col("_offset"))
    return upto(F.col("_rank") + 1) - upto(F.col("_rank"))


def take_mix(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``mix_sources`` takes it.

    Takes the settings of ``mix_sources``. Rows with equal (or null) keys are taken equally often.
    All columns keep their values, whatever their names.
    """
    taken, times, copy = free_names(docs, "taken_key", "times", "copy")
    copies = mix_sources(docs, key, **settings).groupBy(F.col(quoted(key)).alias(taken)).agg(
        F.max("copies").alias(times)).where(F.col(times) > 0)
    return (docs.join(copies, F.col(quoted(key)).eqNullSafe(F.col(taken)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*columns_of(docs)))
