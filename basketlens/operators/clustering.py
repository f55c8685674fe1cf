"""Feature scaling and k-means segmentation.

Features are z-scores with the population deviation (a constant feature maps
to 0).  Spark groups the points into small cells of nearby points and keeps
each cell's size, mean and inner spread.  Cells that spread too much for the
wanted accuracy are split again, so a few thousand cells describe any number
of shoppers.  ``kmeans_cells`` clusters the cells, and the centres then settle
on all points: passes that sum the points nearest to each centre until no
centre moves.  Only cells and centres reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.filters import filter_event_type
from basketlens.operators.kmeans_cells import cluster_cells
from basketlens.operators.reports import purchases_per_user

# Business names given to segments by ascending mean purchase count.
SEGMENT_NAMES = ("gold", "inactive", "new customer", "silver", "platinum")

MAX_K = 10
SEGMENTS = 5
# New cells per pass over the points.
CELLS = 2048
# Spread left inside the cells, as a share of the clustering cost: on one
# feature it keeps the cost within 5% of the optimum.
INNER_SPREAD = {1: 1e-4}
INNER_SPREAD_MANY = 1e-2
# Centres have settled when none moves further than this between two passes.
TOLERANCE = 1e-6
MAX_PASSES = 50


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` z-scores using the mean and population deviation of each column."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    out = joined.withColumns({
        f"{c}{suffix}": F.when(F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .otherwise(F.lit(0.0))
        for c in cols
    })
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def standardize_purchase_counts(events: DataFrame) -> DataFrame:
    """``purchases_per_user`` plus ``z``, the scaled purchase count."""
    return standardize(purchases_per_user(events), ["purchases"], "_z").withColumnRenamed("purchases_z", "z")


def _cell_statistics(cells: DataFrame, cols: Sequence[str]) -> pd.DataFrame:
    """Per ``cell``: weight, mean, extent and inner sum of squares (a bounded number of rows)."""
    stats = cells.groupBy("cell").agg(
        F.count(F.lit(1)).cast("double").alias("weight"),
        (F.count(F.lit(1)) * sum((F.var_pop(c) for c in cols), F.lit(0.0))).alias("inner"),
        *[f(c).alias(f"{name}_{i}") for i, c in enumerate(cols)
          for name, f in (("mean", F.avg), ("lo", F.min), ("hi", F.max))],
    )
    return stats.toPandas()


def _split_cells(points: DataFrame, cols: Sequence[str], cells: pd.DataFrame, new_cells: int) -> DataFrame:
    """The points of ``cells`` only, each cell cut into an equal-width grid over its extent."""
    side = max(2, int((new_cells / len(cells)) ** (1 / len(cols))))
    edges = [f"{name}_{i}" for i in range(len(cols)) for name in ("lo", "hi")]
    boxes = cells[["cell", *edges]].assign(slot=np.arange(len(cells)))
    boxes = points.sparkSession.createDataFrame(
        boxes, ", ".join(["cell long", *[f"{e} double" for e in edges], "slot long"]))
    place = F.col("slot")
    for i, c in enumerate(cols):
        width = F.col(f"hi_{i}") - F.col(f"lo_{i}")
        step = F.when(width > 0, F.least(F.floor((F.col(c) - F.col(f"lo_{i}")) / width * side), F.lit(side - 1)))
        place = place * side + F.coalesce(step, F.lit(0))
    return points.join(F.broadcast(boxes), "cell").select(*cols, place.cast("long").alias("cell"))


def summarize_points(points: DataFrame, cols: Sequence[str], k: int, new_cells: int = CELLS) -> pd.DataFrame:
    """Cells that describe ``points`` well enough to cluster them into up to ``k`` groups.

    Splitting goes on until the spread inside all cells is a small share of the
    cost of ``k`` clusters, or zero: up to ``k`` distinct points are then told
    apart exactly, however close they lie.
    """
    share = INNER_SPREAD.get(len(cols), INNER_SPREAD_MANY)
    means = [f"mean_{i}" for i in range(len(cols))]
    rows = points.select(*cols, F.lit(0).cast("long").alias("cell"))
    fresh = _cell_statistics(rows, cols)
    done = fresh.iloc[:0]
    while True:
        cells = pd.concat([done, fresh]) if len(done) else fresh
        if not cells["inner"].sum() > 0:
            return cells
        cost = cluster_cells(cells[means].to_numpy(), cells["weight"].to_numpy(), k)[-1][1]
        if cells["inner"].sum() <= share * cost:
            return cells
        coarse = fresh["inner"] > share * cost / (2 * max(len(cells), new_cells))
        done = pd.concat([done, fresh[~coarse]]) if len(done) else fresh[~coarse]
        rows = _split_cells(rows, cols, fresh[coarse], new_cells)
        fresh = _cell_statistics(rows, cols)


def elbow_curve(scaled: DataFrame, feature_cols: Sequence[str] = ("z",), max_k: int = MAX_K) -> DataFrame:
    """Within-cluster sum of squares for k = 1..max_k: ``k, wcss``.  It does not choose k.

    One summary of the points serves every k.  No points give no rows.
    """
    cols = list(feature_cols)
    points = scaled.select(*cols).persist()
    try:
        cells = summarize_points(points, cols, max_k)
    finally:
        points.unpersist()
    means = cells[[f"mean_{i}" for i in range(len(cols))]].to_numpy()
    fits = cluster_cells(means, cells["weight"].to_numpy(), max_k) if len(cells) else []
    curve = [(k, float(cost + cells["inner"].sum())) for k, (_, cost) in enumerate(fits, start=1)]
    return scaled.sparkSession.createDataFrame(curve, "k int, wcss double")


def nearest_centre(cols: Sequence[str], centres: np.ndarray) -> Column:
    """Index of the centre nearest to the point in ``cols`` (the lowest index on ties)."""
    distances = [
        F.struct(sum(((F.col(c) - F.lit(float(x))) * (F.col(c) - F.lit(float(x))) for c, x in zip(cols, centre)),
                     F.lit(0.0)).alias("d"), F.lit(i).alias("i"))
        for i, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*distances))["i"]


def settle_centres(points: DataFrame, cols: Sequence[str], centres: np.ndarray,
                   max_passes: int = MAX_PASSES) -> np.ndarray:
    """Move each centre to the mean of its nearest points until none moves."""
    for _ in range(max_passes):
        means = points.groupBy(nearest_centre(cols, centres).alias("cluster")).agg(*[F.avg(c) for c in cols])
        moved = centres.copy()
        for row in means.collect():
            moved[row["cluster"]] = row[1:]
        shift = np.abs(moved - centres).max()
        centres = moved
        if shift <= TOLERANCE:
            break
    return centres


def assign_clusters(df: DataFrame, feature_cols: Sequence[str], k: int = SEGMENTS) -> DataFrame:
    """Add ``cluster``, the nearest of at most ``k`` centres, to every row of ``df``.

    ``df`` is cached, since both the passes of the fit and the result read it;
    ``spark.catalog.clearCache()`` releases it once the result is written.
    """
    cols = list(feature_cols)
    df = df.persist()
    cells = summarize_points(df, cols, k)
    if cells.empty:
        return df.withColumn("cluster", F.lit(0))
    means, weight = cells[[f"mean_{i}" for i in range(len(cols))]].to_numpy(), cells["weight"].to_numpy()
    labels, _ = cluster_cells(means, weight, k)[-1]
    centres = np.array([np.average(means[labels == c], axis=0, weights=weight[labels == c]) for c in np.unique(labels)])
    return df.withColumn("cluster", nearest_centre(cols, settle_centres(df, cols, centres)))


def kmeans_segments(events: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Every shopper's segment from k-means on the scaled purchase count: ``user_id, purchases, cluster``."""
    return assign_clusters(standardize_purchase_counts(events), ["z"], k).select("user_id", "purchases", "cluster")


def rank_clusters(profile: DataFrame, by: str = "mean") -> DataFrame:
    """Add ``rank``: 1 + the number of clusters with a strictly smaller ``by`` (k rows)."""
    return profile.withColumn("rank", F.rank().over(Window.orderBy(by)).cast("int"))


def name_clusters(ranked: DataFrame, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """Add ``name``: the rank-th entry of ``names`` (null beyond the list)."""
    return ranked.withColumn("name", F.try_element_at(F.array(*[F.lit(n) for n in names]), F.col("rank")))


def cluster_profile(assigned: DataFrame, col: str) -> DataFrame:
    """Size and mean of the unscaled ``col`` per cluster: ``cluster, users, mean``."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.col(col).cast("double")).alias("mean")
    )


def segment_profile(assigned: DataFrame, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """Per segment: users, mean purchases, rank by that mean and a business name."""
    return name_clusters(rank_clusters(cluster_profile(assigned, "purchases")), names)


def tier_count_clustering(counts: DataFrame, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """Group the tier totals and name each group by its rank: ``tier, total, rank, name``.

    There are at most as many tiers as groups, so the best clustering gives
    each distinct total a group of its own; groups rank by ascending total.
    """
    rank = F.dense_rank().over(Window.orderBy("total")).cast("int")
    return name_clusters(counts.withColumn("rank", rank), names).select("tier", "total", "rank", "name")


def shopper_value(events: DataFrame) -> DataFrame:
    """Purchase count and total spend of every shopper, with their scaled values.

    No spend or count limit; a shopper whose purchases all lack a price has spend 0.
    """
    per_user = filter_event_type(events).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.coalesce(F.sum("price"), F.lit(0).cast("decimal(29,2)")).alias("total_spending"),
    )
    return standardize(per_user, ["purchase_count", "total_spending"], "_z")


VALUE_FEATURES = ("purchase_count_z", "total_spending_z")


def rfm_kmeans_segments(events: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Segments from k-means on scaled purchase count and total spend together."""
    out = assign_clusters(shopper_value(events), VALUE_FEATURES, k)
    return out.select("user_id", "purchase_count", "total_spending", "cluster")


def rfm_elbow_curve(events: DataFrame, max_k: int = MAX_K) -> DataFrame:
    """The elbow curve on scaled purchase count and total spend together."""
    return elbow_curve(shopper_value(events), VALUE_FEATURES, max_k)


PURCHASES_Z_SQL = """
WITH p AS (SELECT user_id, count(*) AS purchases FROM event_log WHERE event_type = 'purchase' GROUP BY user_id),
s AS (SELECT avg(purchases) AS m, stddev_pop(purchases) AS sd FROM p)
SELECT user_id, purchases, CASE WHEN sd > 0 THEN (purchases - m) / sd ELSE 0.0 END AS z FROM p, s
"""
