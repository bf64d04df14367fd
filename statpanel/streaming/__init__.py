"""Structured Streaming jobs that consume the change feed.

Every job produces the same final table regardless of batching, arrival order or restarts. Duplicates can arrive
arbitrarily late, so no job uses a watermark: message IDs are kept off-heap in the RocksDB state store, and all
writes are idempotent.
"""
