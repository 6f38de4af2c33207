"""Pre-billing preparation of telecom usage records on Apache Spark.

The package stages billable call detail records (CDRs) into a pool without
duplicates, rates SMS segments against per-subscriber quotas, cuts the backlog
into ordered export batches and writes the batch files, and applies retention
to exported rows.  Every step is a DataFrame transformation, so the same code
runs as a batch job or inside a Structured Streaming ``foreachBatch``.
"""

from billprep.config import BillingConfig, DEFAULT_CONFIG

__all__ = ["BillingConfig", "DEFAULT_CONFIG"]
