"""txsieve: validate, deduplicate, route and aggregate transaction events on Spark.

Every operator is a ``DataFrame -> DataFrame`` transform built from Spark SQL
expressions, so the same code runs over a bounded log table, a replayed
micro-batch or a Structured Streaming query.
"""

from txsieve.session import build_session, work_root

__all__ = ["build_session", "work_root"]
