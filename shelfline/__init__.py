"""shelfline: vendor-managed retail stock on Spark.

A library of DataFrame transformations for an apparel vendor that keeps racks
stocked inside grocery chains.  It normalises retailer sales feeds and the
delivery ledger, checks and merges them into fact tables, derives stock on hand
per store and item group, writes off phantom stock, recommends restock orders
within rack space, approval and warehouse limits, and reports sales by store,
item, fiscal period and division.

Every operator handles all divisions in one Spark job: ``division`` is part of
every store-level key, join and window.

Layout:

* ``sources``   - readers of the raw tables and the feed normalisers.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - checks, lookups, merges, stock, restock and sales logic.
* ``plans``     - named queries over a folder of input tables.
* ``streaming`` - the loaders driven by Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
