"""Products that a shopper is likely to buy next.

Matrix factorisation learns a short vector for each product from what shoppers
viewed, carted and bought.  A shopper's own vector follows from the products they
dealt with, so any number of shoppers is scored in one pass, against the vectors
of the catalogue.  A product's popularity is multiplied by how much better it fits
this shopper than the average one.  Whether tastes differ enough for that is
decided on the days just before the forecast.

Products are kept in nested groups of similar ones.  A shopper skips every group
whose best possible score is below ten products found already, so the lists are
those of the whole catalogue, but a larger one costs each shopper hardly more.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.filters import PURCHASE
from basketlens.operators.shoppers import CART

TEST_DAYS = 30
LIST_LENGTH = 10
# Few numbers a vector tell groups of shoppers apart, more only fit single ones.
RANK = 4
RIDGE = 0.1
# How sure an event makes us that the shopper likes the product.
CONFIDENCE = {"view": 2.0, CART: 6.0, PURCHASE: 10.0}
# Powers of the fit to choose from: the first one, unless another is clearly better.
POWERS = (1.0, 0.0, 2.0)
LEAST_FIT = 1e-4
# Shoppers that a task scores together, and products and groups that it holds for them.
SHOPPERS_AT_ONCE = 2_000
SCORES_AT_ONCE = 4_000_000
# Products in the smallest groups, and how many of these give the first ten.
GROUP_SIZE = 32
FIRST_GROUPS = 4


class Tastes(NamedTuple):
    """Products in ascending order, their vectors, how well each fits the average shopper, and how often it was bought."""

    products: np.ndarray
    vectors: np.ndarray
    usual: np.ndarray
    purchases: np.ndarray

    def shoppers(self, baskets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The vector of each shopper, from the places and confidence in their basket."""
        square = self.vectors.T @ self.vectors + RIDGE * np.eye(self.vectors.shape[1])
        shoppers = np.zeros((len(baskets), self.vectors.shape[1]))
        for i, (places, confidence) in enumerate(baskets):
            y = self.vectors[places]
            shoppers[i] = np.linalg.solve(square + (y.T * confidence) @ y, y.T @ (1 + confidence))
        return shoppers


class Ranking:
    """Finds the best products of shoppers, by popularity times a ``power`` of how much better than usual they fit."""

    def __init__(self, tastes: Tastes, power: float):
        self.tastes, self.power = tastes, power
        self.sellers = np.argsort(-tastes.purchases, kind="stable")
        # One more product than there is fills up the groups; nobody ever gets it.
        self.sold = np.append(np.log(tastes.purchases + 0.5), -np.inf)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if not power or not len(tastes.products):
            return
        weights = (tastes.purchases + 0.5) ** (1 / power) / tastes.usual
        vectors = tastes.vectors * weights[:, None]
        vectors = np.vstack([vectors, vectors[:1]])
        n = len(tastes.products)
        depth = max(0, int(np.ceil(np.log2(n / GROUP_SIZE))))
        members = np.full(-(-n // 2**depth) * 2**depth, n)
        members[:n] = np.arange(n)
        for level in range(depth + 1):
            members = members.reshape(2**level, -1)
            held = vectors[members]
            low, high = held.min(axis=1), held.max(axis=1)
            self.levels.append((low, high, self.sold[members].max(axis=1)))
            if level < depth:  # halve each group where it is widest
                widest = np.argmax(high - low, axis=1)[:, None, None]
                order = np.argsort(np.take_along_axis(held, widest, axis=2)[:, :, 0], axis=1, kind="stable")
                members = np.take_along_axis(members, order, axis=1)
        self.members = members

    def limits(self, shoppers: np.ndarray, level: int, groups: np.ndarray) -> np.ndarray:
        """A score that no product of the group exceeds, for each shopper and group."""
        low, high, sold = (values[groups] for values in self.levels[level])
        most = np.maximum(shoppers * low, shoppers * high).sum(axis=-1)
        with np.errstate(divide="ignore"):
            fitting = self.power * np.log(np.maximum(most, 0))
        return np.maximum(fitting, self.power * np.log(LEAST_FIT) + sold) + 1e-9

    def scores(self, shoppers: np.ndarray, places: np.ndarray) -> np.ndarray:
        known = np.minimum(places, len(self.tastes.products) - 1)
        fits = (shoppers * self.tastes.vectors[known]).sum(axis=-1) / self.tastes.usual[known]
        return self.power * np.log(np.maximum(fits, LEAST_FIT)) + self.sold[places]

    def best(self, shoppers: np.ndarray, owned: list[np.ndarray]) -> list[np.ndarray]:
        """Places of the ten best products for each shopper, without those bought before."""
        if self.power and shoppers.any(axis=1).all():
            return self.fitting(shoppers, owned)
        # Without tastes, popularity alone decides.
        lists = [self.sellers[:LIST_LENGTH + len(places)] for places in owned]
        lists = [found[~np.isin(found, places)][:LIST_LENGTH] for found, places in zip(lists, owned)]
        known = np.flatnonzero(shoppers.any(axis=1)) if self.power else ()
        if len(known):
            for i, found in zip(known, self.fitting(shoppers[known], [owned[i] for i in known])):
                lists[i] = found
        return lists

    def fitting(self, shoppers: np.ndarray, owned: list[np.ndarray]) -> list[np.ndarray]:
        count, size = len(shoppers), len(self.sold)
        bought = np.sort(np.concatenate([i * size + places for i, places in enumerate(owned)]))

        def new_scores(who: np.ndarray, places: np.ndarray) -> np.ndarray:
            scores, pairs = self.scores(shoppers[who], places), who * size + places
            if len(bought):
                scores[bought[np.minimum(np.searchsorted(bought, pairs), len(bought) - 1)] == pairs] = -np.inf
            return scores

        # The tenth best product of a few promising groups: what scores less is out.
        everyone = np.arange(count)[:, None]
        groups = np.zeros((count, 1), np.int64)
        for level in range(1, len(self.levels)):
            groups = np.concatenate([2 * groups, 2 * groups + 1], axis=1)
            if groups.shape[1] > FIRST_GROUPS:
                limits = self.limits(shoppers[:, None], level, groups)
                groups = np.take_along_axis(groups, np.argpartition(-limits, FIRST_GROUPS, axis=1)[:, :FIRST_GROUPS], axis=1)
        first = self.members[groups].reshape(count, -1)
        scores = new_scores(np.broadcast_to(everyone, first.shape), first)
        least = np.full(count, -np.inf)
        if first.shape[1] >= LIST_LENGTH:
            least = np.partition(scores, -LIST_LENGTH, axis=1)[:, -LIST_LENGTH]

        who, groups = np.arange(count), np.zeros(count, np.int64)
        for level in range(1, len(self.levels)):
            who, groups = np.repeat(who, 2), np.stack([2 * groups, 2 * groups + 1], axis=1).ravel()
            kept = self.limits(shoppers[who], level, groups) >= least[who]
            who, groups = who[kept], groups[kept]
            if len(who) * GROUP_SIZE > SCORES_AT_ONCE and count > 1:
                half = count // 2
                return self.fitting(shoppers[:half], owned[:half]) + self.fitting(shoppers[half:], owned[half:])
        places = self.members[groups].ravel()
        who = np.repeat(who, self.members.shape[1])
        scores = new_scores(who, places)
        kept = np.isfinite(scores) & (scores >= least[who] - 1e-9)
        who, places, scores = who[kept], places[kept], scores[kept]
        order = np.lexsort((places, -scores, who))
        ends = np.cumsum(np.bincount(who, minlength=count))
        return [found[:LIST_LENGTH] for found in np.split(places[order], ends[:-1])]


def shopper_products(events: DataFrame, until: datetime) -> DataFrame:
    """What each shopper did with each product up to ``until``: confidence, and whether they bought it."""
    kind = F.col("event_type")
    confidence = F.coalesce(*[F.when(kind == name, weight) for name, weight in CONFIDENCE.items()], F.lit(1.0))
    return (events.where((F.col("event_time") <= F.lit(until)) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("user_id", "product_id")
            .agg(F.max(confidence).alias("confidence"), F.max(kind.eqNullSafe(PURCHASE)).alias("owned")))


def learn_tastes(events: DataFrame, until: datetime) -> Tastes:
    """Vectors of all products seen up to ``until``; only these and the products' purchases reach the driver."""
    seen = events.where((F.col("event_time") <= F.lit(until)) & F.col("product_id").isNotNull())
    sold = (seen.groupBy("product_id").agg(F.count(F.when(F.col("event_type") == PURCHASE, 1)).alias("purchases"))
            .toArrow().sort_by("product_id"))
    products = sold["product_id"].to_numpy().astype(np.int64)
    vectors, average = np.zeros((len(products), RANK)), np.zeros(RANK)
    # The model needs small numbers as ids; two shoppers who share one only blur each other a little.
    ratings = shopper_products(events, until).select(
        F.pmod(F.xxhash64("user_id"), F.lit(2**31 - 1)).cast("int").alias("user"), "product_id", "confidence")
    if not ratings.isEmpty():
        model = ALS(rank=RANK, maxIter=8, regParam=0.02, alpha=1.0, implicitPrefs=True, seed=7, userCol="user",
                    itemCol="product_id", ratingCol="confidence").fit(ratings)
        factors = model.itemFactors.toArrow()
        vectors[np.searchsorted(products, factors["id"].to_numpy())] = np.stack(factors["features"].to_numpy())
        average[:] = model.userFactors.agg(*[F.avg(F.col("features")[k]) for k in range(RANK)]).first()
    return Tastes(products, vectors, np.maximum(vectors @ average, 1e-9), sold["purchases"].to_numpy().astype(np.float64))


def shopper_baskets(events: DataFrame, until: datetime) -> DataFrame:
    """One row per shopper with an event up to ``until``; the catalogue bounds the products in it."""
    pairs = shopper_products(events, until).groupBy("user_id").agg(
        F.collect_list(F.struct("product_id", "confidence", "owned")).alias("basket"))
    shoppers = events.where((F.col("event_time") <= F.lit(until)) & F.col("user_id").isNotNull()).select("user_id").distinct()
    return shoppers.join(pairs, "user_id", "left")


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shoppers in turn, so few at a time that what is held for them fits in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, SHOPPERS_AT_ONCE):
            yield batch.slice(start, SHOPPERS_AT_ONCE)


def read_baskets(batch: pa.RecordBatch, tastes: Tastes) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[np.ndarray]]:
    baskets, owned = [], []
    for basket in batch.column("basket").to_pylist():
        places = np.searchsorted(tastes.products, [p["product_id"] for p in basket or ()]).astype(np.int64)
        baskets.append((places, np.array([p["confidence"] for p in basket or ()])))
        owned.append(places[np.array([p["owned"] for p in basket or ()], bool)])
    return baskets, owned


def choose_power(events: DataFrame, until: datetime, days: int) -> float:
    """The power with most purchases foretold in the ``days`` up to ``until``, from what was known before them."""
    before = until - timedelta(days=days)
    tastes = learn_tastes(events, before)
    if not len(tastes.products):
        return POWERS[0]
    later = events.where((F.col("event_type") == PURCHASE) & (F.col("event_time") > F.lit(before))
                         & (F.col("event_time") <= F.lit(until)) & F.col("product_id").isNotNull())
    test = shopper_baskets(events, before).join(
        later.groupBy("user_id").agg(F.collect_set("product_id").alias("later")), "user_id")
    shared = events.sparkSession.sparkContext.broadcast([Ranking(tastes, power) for power in POWERS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tastes = shared.value[0].tastes
        for batch in small_batches(batches):
            baskets, owned = read_baskets(batch, tastes)
            shoppers, later = tastes.shoppers(baskets), batch.column("later").to_pylist()
            hits = [sum(len(set(tastes.products[places].tolist()) & set(bought)) for places, bought
                        in zip(ranking.best(shoppers, owned), later)) for ranking in shared.value]
            yield pa.RecordBatch.from_arrays([pa.array(POWERS), pa.array(hits, pa.int64())], ["power", "hits"])

    hits = dict(map(tuple, test.mapInArrow(run, "power double, hits long").groupBy("power").agg(F.sum("hits")).collect()))
    usual = hits.get(POWERS[0], 0)
    # Twice the standard deviation of the difference, so that chance does not decide.
    better = {power: n for power, n in hits.items() if n - usual > 2 * (n + usual) ** 0.5}
    return max(better, key=better.get, default=POWERS[0])


def recommend_products(events: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Ten products for each shopper, best first, chosen ``days`` before the latest event: user_id, rank, product_id, bought.

    ``bought`` tells whether the shopper bought the product after that time,
    which the choice knows nothing of.  Products bought before are left out.
    """
    latest = events.agg(F.max("event_time")).first()[0]
    if latest is None:
        return events.sparkSession.createDataFrame([], "user_id bigint, rank int, product_id int, bought boolean")
    now = latest - timedelta(days=days)
    power, tastes = choose_power(events, now, days), learn_tastes(events, now)
    shared = events.sparkSession.sparkContext.broadcast(Ranking(tastes, power))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tastes = shared.value.tastes
        for batch in small_batches(batches):
            baskets, owned = read_baskets(batch, tastes)
            best = shared.value.best(tastes.shoppers(baskets), owned)
            sizes = [len(places) for places in best]
            places = np.concatenate([*best, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_id").take(pa.array(np.repeat(np.arange(len(best)), sizes))),
                 pa.array(np.concatenate([np.arange(n) + 1 for n in [*sizes, 0]]).astype(np.int32)),
                 pa.array(tastes.products[places].astype(np.int32))], ["user_id", "rank", "product_id"])

    lists = shopper_baskets(events, now).mapInArrow(run, "user_id bigint, rank int, product_id int")
    later = (events.where((F.col("event_type") == PURCHASE) & (F.col("event_time") > F.lit(now)))
             .select("user_id", "product_id").distinct().withColumn("bought", F.lit(True)))
    return (lists.join(later, ["user_id", "product_id"], "left")
            .select("user_id", "rank", "product_id", F.coalesce("bought", F.lit(False)).alias("bought")))
