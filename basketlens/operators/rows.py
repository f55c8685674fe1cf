"""Row-level building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows emitted by one generator row when a counted row is expanded back into
# its copies.  Larger counts are first split into chunks of this size and the
# chunks spread over tasks, so one heavily repeated row never lands in one task.
EXPAND_CHUNK_ROWS = 50_000


def expand_counts(df: DataFrame, count_col: str, index_col: str | None = None,
                  chunk_rows: int | None = None) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count of 0 or less vanish).

    ``index_col``, when given, numbers the copies of a row 0, 1, 2, ...
    Rows with counts up to ``chunk_rows`` expand where they are; larger counts
    are split into chunks that are redistributed before they expand.
    """
    chunk_rows = chunk_rows or EXPAND_CHUNK_ROWS
    n = F.col(count_col)
    small = df.where((n > 0) & (n <= chunk_rows)).withColumn("_first", F.lit(0).cast("long"))
    large = (
        df.where(n > chunk_rows)
        .withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(chunk_rows).cast("long"))))
        .repartition("_first", *[c for c in df.columns if c != count_col][:3])
    )
    both = small.unionByName(large)
    size = F.least(n - F.col("_first"), F.lit(chunk_rows).cast("long"))
    out = both.withColumn("_i", F.explode(F.sequence(F.col("_first"), F.col("_first") + size - 1)))
    if index_col:
        out = out.withColumn(index_col, F.col("_i"))
    return out.drop("_first", "_i", count_col)
