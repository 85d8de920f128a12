"""starloom: dimensional modelling on Spark.

A library of DataFrame-in, DataFrame-out operators that turn raw tables into
star schemas: keyed dimensions, facts, calendars, slowly changing
dimensions, hierarchies, bins, pivots, aggregate facts and range
partitions.  ``starloom.operators`` holds the general operators,
``starloom.functions`` column expressions, ``starloom.sources`` reading and
storing tables, ``starloom.streaming`` continuous loads, and
``starloom.plans`` ready-made jobs over the reseller tables.
"""

__version__ = "0.1.0"
