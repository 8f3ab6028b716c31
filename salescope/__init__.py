"""salescope: sales and customer analytics for a web shop, built on Spark DataFrames.

The library reads five shop tables (categories, products, customers, shop_orders,
order_items), validates and stores them, and answers the shop's business questions
(revenue trends, rankings, margins, churn, retention, ...) as lazy DataFrames that
Catalyst plans and the cluster executes.

Layout:

- ``salescope.model``      declared schemas, keys, required columns and references
- ``salescope.functions``  shared column expressions: money, exact ratios, period labels, draws
- ``salescope.sources``    reading the tables, CSV export, stored-table writes
- ``salescope.operators``  building blocks: de-duplicated facts, joins, quality checks, sampling
- ``salescope.plans``      the business reports and the jobs around them
- ``salescope.streaming``  incremental versions of two reports over streamed orders
- ``salescope.jobs``       one function per job taking ``(spark, tables_path)``
"""

__version__ = "0.1.0"
