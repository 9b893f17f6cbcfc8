"""Keyed-table write semantics expressed as DataFrame operations.

A keyed table holds one row per key. Loading a delivery keeps, per key, the
row of the latest line; upserting merges new rows over stored ones; a patch
sets only some columns; a counter table adds increments.

Survivors are picked with a grouped ``max_by`` rather than a window: the
aggregate is computed partially on the map side, so a key that holds a large
share of all rows is reduced before the shuffle instead of landing whole in
one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER = "__keyloom_order"
_MATCHED = "__keyloom_matched"


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str | Column = "line_no",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by``.

    Rows that tie on ``order_by`` must be identical (re-sent copies), so any
    of them may survive. ``columns`` lists the output columns in order
    (default: every input column except ``order_by`` when it is a name).
    """
    key = list(key)
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    if columns is None:
        columns = [c for c in df.columns if not (isinstance(order_by, str) and c == order_by)]
    values = [c for c in columns if c not in key]
    if not values:
        return df.select(*key).distinct().select(*columns)
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("__latest"))
    return latest.select(*[F.col(c) if c in key else F.col(f"__latest.{c}").alias(c) for c in columns])


def keyed_upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    updates_order: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into ``target``: a key present in ``updates`` takes its row,
    other stored rows stay.

    When ``updates`` repeats a key, the row with the greatest ``updates_order``
    wins. The result has ``target``'s columns; ``updates`` columns are bound by
    name.
    """
    columns = target.columns
    old = target.select(*columns, F.struct(F.lit(0), F.lit(0).cast("long")).alias(_ORDER))
    new_order = F.col(updates_order).cast("long") if updates_order else F.lit(0).cast("long")
    new = updates.select(*columns, F.struct(F.lit(1), new_order).alias(_ORDER))
    return latest_per_key(old.unionByName(new), key, order_by=_ORDER, columns=columns)


def partial_upsert(
    target: DataFrame, patch: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Set only ``columns`` for the keys in ``patch``; other columns stay.

    A key missing from ``target`` is inserted with its other columns null. A
    null in the patch clears that cell, so matching uses a flag rather than
    ``coalesce``. ``patch`` must hold one row per key.
    """
    key = list(key)
    flagged = patch.select(*key, *[F.col(c).alias(f"__new_{c}") for c in columns],
                           F.lit(True).alias(_MATCHED))
    joined = target.join(flagged, on=key, how="full_outer")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col(_MATCHED), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def counter_merge(
    totals: DataFrame, increments: DataFrame, key: Sequence[str], counter: str = "count"
) -> DataFrame:
    """Add ``increments`` to stored ``totals`` per key (a counter column's write)."""
    both = totals.select(*key, counter).unionByName(increments.select(*key, counter))
    return both.groupBy(*key).agg(F.sum(counter).cast("long").alias(counter))
