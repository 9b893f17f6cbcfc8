"""Reports on keys delivered on more than one line.

A delivery may repeat a key: a re-sent line repeats its ``line_no`` with
identical values, a correction is a new line. The report counts the distinct
lines and the distinct value versions per key and names the line a load keeps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_conflicts(
    delivery: DataFrame, key: Sequence[str], values: Sequence[str], line_col: str = "line_no"
) -> DataFrame:
    """Keys with more than one distinct line: ``lines``, ``versions``, ``winner_line``.

    ``versions`` counts distinct tuples of ``values``; nulls compare equal and
    arrays compare element by element. Copies sharing a line do not count.
    """
    per_key = delivery.groupBy(*key).agg(
        F.count_distinct(line_col).alias("lines"), F.count_distinct(F.struct(*values)).alias("versions"),
        F.max(line_col).cast("long").alias("winner_line"))
    return per_key.where(F.col("lines") > 1)
