"""Prepare a text corpus for language model training: filtering, scanning, scoring, deduplication, mixing and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and processes whole documents.
Null text is treated as empty. Operators that return the input rows preserve extra columns, overwriting only those
that share a name with an output column. The rest of the library does not depend on this subpackage.
"""
