"""Top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps only its best ``k`` rows and a single final merge sees at most
    ``k`` rows per task, so no full sort or range shuffle happens. Make the
    order total (add a tie-break) when ties at the cut must be settled.
    """
    return df.orderBy(*order).limit(int(k))
