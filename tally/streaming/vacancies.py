"""Streaming merge of fetched vacancy batches into the current-vacancy table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans.vacancies import CURRENT_COLUMNS, vacancy_fields
from tally.streaming.sinks import write_upserts

DEFAULT_TRIGGER = {"processingTime": "1 minute"}
_ORDER = ["published_at", "salary_from", "city", "name", "currency", "archived"]


def vacancy_current_merge_stream(records: DataFrame, table_path: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Merge every fetched record into the current row of its vacancy id.

    The state keeps, per id, the winning snapshot (latest ``published_at``;
    ties to larger ``salary.from``, then city, then name, NULLs lowest) and the
    number of records seen. The winner is a maximum, so batches may arrive in
    any order and an older snapshot arriving late never replaces a newer one.
    Each batch writes the ids it changed; the table's current content is the
    newest row per id (:func:`tally.streaming.sinks.read_newest_per_key`).
    """
    flat = vacancy_fields(records)
    merged = flat.groupBy("id").agg(F.max(F.struct(*_ORDER)).alias("best"),
                                    F.count(F.lit(1)).alias("snapshots"))

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", *[F.col(f"best.{c}").alias(c) for c in _ORDER], "snapshots")
        write_upserts(rows.select(*CURRENT_COLUMNS), table_path, batch_id, ["id"])

    return (merged.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(store).start())
