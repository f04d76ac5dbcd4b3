"""marketlens: marketplace order analytics on Spark.

The package turns raw marketplace exports (orders, items, payments, customers,
products, sellers, reviews, geolocation and a category translation) into the
KPIs a commerce team watches: delivered sales per state, customer lifetime
value, failure rates per category / product / seller / state, data-quality
reports and chart-ready report tables.  Everything is a lazy Spark DataFrame
plan; only the sinks in ``marketlens.sources.warehouse`` and
``marketlens.plans.reports`` write.
"""

__version__ = "0.1.0"
