"""First-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per key: the row that sorts first by ``order``.

    Implemented as ``min`` over a struct whose leading fields are the sort
    keys, so it is an ordinary partial/final aggregation (map-side combined)
    rather than a window over every row. ``order`` entries are plain columns
    compared ascending; NULLs sort first, so wrap a column in
    ``F.isnull(c)`` beforehand to push NULLs last.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    sort_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*sort_fields, *[F.col(c) for c in cols]).alias("__first")
    return df.groupBy(*keys).agg(F.min(packed).alias("__first")).select(
        *keys, *[F.col(f"__first.{c}").alias(c) for c in cols]
    )
