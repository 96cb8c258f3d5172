"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Each function starts and returns a query. By default the query processes all available data and
stops, to be restarted by a scheduler; with ``every="1 minute"`` it keeps running. Progress is
checkpointed in the lake and batch writes are idempotent, so a restart neither loses nor duplicates
data.

Job state, such as totals, IDs and booking versions, is held in Spark's state store, where a batch
looks up only its own keys. Rows are pre-aggregated by key before the shuffle, so hot keys do not
cause skew. Jobs that accept arbitrarily late data never evict state; they use the RocksDB state
store unless the session configures another provider.
"""
