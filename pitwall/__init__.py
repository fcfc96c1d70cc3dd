"""pitwall: motor-racing results analytics on Apache Spark.

The library loads the dated drops of a racing results feed into typed tables,
keeps them current with repeatable upserts and a queryable row history, and
builds race results, season standings and all-time rankings from them.
Every job is a DataFrame / Spark SQL plan; Catalyst and adaptive execution
choose the physical strategy.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
