"""martflow: order analytics for an online shop, built on Spark DataFrames.

Raw customer, product, order and click-event tables are checked against
declarative quality rules, refined through bronze, silver and gold layers and
published as daily sales, customer segment and product performance marts.
Every transformation is a lazy ``DataFrame -> DataFrame`` function, so the
same code runs on a laptop or a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
