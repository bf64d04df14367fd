"""Marker files for checking that an output directory is complete and was built from the current input.

A build marker is an empty file added to the directory after the write completes. Its name contains a hash of the
source fingerprint and the directory size. A partial write therefore has no marker, overwriting the directory
removes the marker, and losing a data file invalidates it.
"""

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from statpanel.sources import files

_INPUT_MARKER = "_INPUT"


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a table fingerprint from the paths, sizes and modification times of its files."""
    files_df = files.list_data_files(spark, path)
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64(*files_df.columns))
    ).first()
    return f"{file_count}:{digest}"


def write_build_marker(
    spark: SparkSession, directory: str, source_fingerprint: str
) -> None:
    """Record that the directory's current contents were built from the given source."""
    files.write_lines(
        spark, _build_marker_path(spark, directory, source_fingerprint), []
    )


def has_valid_build_marker(
    spark: SparkSession, directory: str, source_fingerprint: str
) -> bool:
    """Return whether the directory was built from the given source and is still complete."""
    return files.exists(spark, directory) and files.exists(
        spark, _build_marker_path(spark, directory, source_fingerprint)
    )


def write_input_fingerprint(
    spark: SparkSession, directory: str, fingerprint: str
) -> None:
    """Record the input fingerprint (see ``compute_fingerprint``) for a table or a directory of tables."""
    files.write_lines(spark, f"{directory}/{_INPUT_MARKER}", [fingerprint])


def read_input_fingerprint(spark: SparkSession, directory: str) -> str | None:
    """Return the fingerprint recorded by ``write_input_fingerprint``, or ``None`` if there is none."""
    path = f"{directory}/{_INPUT_MARKER}"
    return files.read_text(spark, path).strip() if files.exists(spark, path) else None


def _build_marker_path(
    spark: SparkSession, directory: str, source_fingerprint: str
) -> str:
    digest = hashlib.sha256(
        f"{source_fingerprint}/{files.total_bytes(spark, directory)}".encode()
    ).hexdigest()
    return f"{directory}/_BUILT_{digest}"
