"""retailstar: a Spark-native retail sales warehouse.

It stages a flat extract of order lines, checks its quality, models it as a star
schema (location, product, customer and calendar dimensions around one fact
table), keeps that star current with repeatable incremental and streaming loads,
and answers sales and customer questions on it. Every job is a DataFrame plan that
Spark distributes; nothing table-sized passes through the Python driver.
"""

__version__ = "0.1.0"
