"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, long): the smallest node it reaches.

    Large-star and small-star steps alternate: each replaces a node's links by
    links to its smallest neighbour, until every component is a star around its
    smallest node.  The smallest neighbours are aggregated before each shuffle,
    and the joins may split a node with very many links.  Links with a null end
    and links from a node to itself are left out.
    """
    def directed(df: DataFrame) -> DataFrame:
        return (df.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                .distinct())

    def kept(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df = scratch.keep(df, name)
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    now, state = kept(directed(links), "links-0")
    step = 0
    while state[0]:
        step += 1
        both = now.union(now.select("low", "high"))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        large = (now.join(least, F.col("low") == F.col("node"))
                 .select("high", F.least("low", "least").alias("low")).distinct())
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(least, F.col("high") == F.col("node"))
        small = small.select(F.explode(F.array(F.struct(F.col("high").alias("a"), F.col("least").alias("b")),
                                               F.struct(F.col("low").alias("a"), F.col("least").alias("b")))).alias("x"))
        after, new_state = kept(directed(small.select("x.a", "x.b")), f"links-{step}")
        scratch.drop(f"links-{step - 1}")
        now, done = after, new_state == state
        state = new_state
        if done:
            break
    return (now.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(now.select("low", "low").distinct()))
