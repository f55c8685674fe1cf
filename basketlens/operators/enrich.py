"""Adding product attributes from the product file to events.

Nothing makes ``product_id`` unique in the product file.  A plain left join
would multiply events and inflate revenue, so the file is first reduced to one
whole row per product (the item dimension), and only then joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import prefer_non_null
from basketlens.schemas import ITEM_ATTRIBUTES, ITEM_SCHEMA
from basketlens.sources.tables import add_missing_columns


def informative_items(items: DataFrame) -> DataFrame:
    """Product-file rows with at least one non-null attribute (empty text counts)."""
    return items.dropna(how="all", subset=ITEM_ATTRIBUTES)


def item_dimension(items: DataFrame) -> DataFrame:
    """One informative row per non-null product id, taken whole from one file row.

    Preference: the row with the most non-null attributes, then attributes in
    ascending order with nulls last.  Exact repeats count once.
    """
    filled = sum(F.col(a).isNotNull().cast("int") for a in ITEM_ATTRIBUTES)
    order = [(-filled).alias("_filled")]
    for a in ITEM_ATTRIBUTES:
        order += [F.col(a).isNull().alias(f"_null_{a}"), F.col(a)]
    best = (
        informative_items(items)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min(F.struct(*order)).alias("_best"))
    )
    return best.select("product_id", *[F.col(f"_best.{a}").alias(a) for a in ITEM_ATTRIBUTES])


def enrich_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """Fill ``category_id``, ``category_code`` and ``brand`` of each event from its product.

    Every event yields exactly one row.  Where the applying product row has an
    attribute it replaces the event's value; otherwise the event's value stays
    (null for events without those columns).  A null product id never matches.

    Spark picks the join by the sizes it sees, and where it shuffles, adaptive
    execution splits the partitions of very popular products.
    """
    dim = item_dimension(items).select(
        "product_id", *[F.col(a).alias(f"_item_{a}") for a in ITEM_ATTRIBUTES]
    )
    base = add_missing_columns(events, ITEM_SCHEMA)
    joined = base.join(dim, "product_id", "left")
    out_cols = [c for c in base.columns]
    return joined.select(
        *[prefer_non_null(f"_item_{c}", c).alias(c) if c in ITEM_ATTRIBUTES else F.col(c)
          for c in out_cols]
    )


INFORMATIVE_ITEMS_SQL = """
SELECT * FROM item_catalog
WHERE category_id IS NOT NULL OR category_code IS NOT NULL OR brand IS NOT NULL
"""

ITEM_DIMENSION_SQL = """
SELECT product_id, category_id, category_code, brand FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY (CASE WHEN category_id IS NULL THEN 0 ELSE 1 END + CASE WHEN category_code IS NULL THEN 0 ELSE 1 END
              + CASE WHEN brand IS NULL THEN 0 ELSE 1 END) DESC,
             category_id ASC NULLS LAST, category_code ASC NULLS LAST, brand ASC NULLS LAST) AS rn
  FROM item_catalog
  WHERE product_id IS NOT NULL
    AND (category_id IS NOT NULL OR category_code IS NOT NULL OR brand IS NOT NULL))
WHERE rn = 1
"""

def enrich_sql(source: str = "event_log") -> str:
    """Reference SQL of enrichment of the six-column relation ``source`` (DuckDB dialect)."""
    return f"""
SELECT e.event_time, e.event_type, e.product_id, e.price, e.user_id, e.user_session,
       d.category_id, d.category_code, d.brand
FROM {source} e LEFT JOIN ({ITEM_DIMENSION_SQL}) d ON e.product_id = d.product_id
"""


ENRICH_EVENTS_SQL = enrich_sql()

PURCHASES_IN_PERIOD_SQL = f"""
SELECT event_time, price, category_code, brand, user_id FROM ({ENRICH_EVENTS_SQL})
WHERE event_type = 'purchase'
  AND event_time BETWEEN TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2023-02-28 23:59:59'
ORDER BY event_time
"""

CATEGORY_SALES_SQL = f"""
SELECT category_code, brand, count(*) AS purchases,
       CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS revenue, count(DISTINCT user_id) AS buyers
FROM ({ENRICH_EVENTS_SQL})
WHERE event_type = 'purchase'
  AND event_time BETWEEN TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2023-02-28 23:59:59'
GROUP BY category_code, brand
"""
