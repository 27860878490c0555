"""kassa: sales-transaction analytics on Spark.

Decodes JSON transaction messages from a topic, keeps the latest version of each
transaction, maintains sales totals by category, day and month however late the
messages arrive, and delivers the results to tables and a search index through
idempotent upserts. The same DataFrame functions serve batch tables and
Structured Streaming queries.
"""

__all__ = ["schema", "session"]
