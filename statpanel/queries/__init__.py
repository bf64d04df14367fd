"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write use a unique path under the checkpoint directory and return the data read back. Where a result
can be expressed in SQL, the ``<QUERY>_SQL`` constant below the query is the DuckDB reference that tests compare it
with. The other ``_SQL`` constants cover the deterministic part of results that are partly sampled or estimated.
"""
