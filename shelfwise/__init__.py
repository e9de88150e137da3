"""shelfwise: retail order and inventory analytics on Apache Spark.

The package turns the tables of an online book shop (catalog, customers,
carts, orders and restocks) into sales reports, catalog views, bulk
request processing, stock ledgers, integrity checks and streaming jobs.
Every job is a DataFrame plan over whole tables, so it scales with the
cluster rather than with one request at a time.
"""

__version__ = "0.1.0"
