"""basketlens: e-commerce clickstream warehouse and customer analytics on PySpark.

The package turns raw monthly event files and a product file into a typed,
deduplicated and enriched event fact table, and computes the shop's reports on
it: event mix, sales trends, price distributions, purchase-frequency and spend
histograms, lifecycle tiers and k-means segments.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
work is planned by Catalyst and runs on the executors.
"""

from basketlens.session import build_session, checkpoint_root, warehouse_root

__all__ = ["build_session", "checkpoint_root", "warehouse_root"]
