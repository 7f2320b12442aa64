"""Customer analytics for retail on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations,
``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose them into runnable jobs.
Importing these packages does not start Spark; the caller owns the Spark session.
"""

from patronage.config import DEFAULT_POLICY, Policy, SegmentRule

__all__ = ["DEFAULT_POLICY", "Policy", "SegmentRule"]
