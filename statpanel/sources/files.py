"""File listing and small text file utilities, using the Hadoop FileSystem API so paths resolve as in Spark."""

import uuid
from collections.abc import Iterable
from contextlib import closing
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

_LINES_PER_WRITE = 1000
# Glob for Spark's output in a table directory: data files, markers, checksums and partition directories.
_TABLE_FILES = "{part-*,_*,.*,[a-z]*=*}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it, comparing fully qualified paths."""
    return f"{_qualify_path(spark, path)}/".startswith(
        f"{_qualify_path(spark, folder)}/"
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's entry names sorted by code point, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains non-Spark files, which an overwrite would delete."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        table_files = (
            fs.globStatus(_resolve_hadoop_path(spark, f"{path}/{_TABLE_FILES}")[1])
            or ()
        )
        if len(fs.listStatus(hadoop_path)) > len(table_files):
            raise FileExistsError(
                f"Not replacing {path}, which holds files that Spark did not write"
            )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path``, ``length`` and ``modificationTime`` of a table's data files without reading their contents."""
    require_exists(spark, path)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "length", "modificationTime")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a directory of JSON Lines files, returning an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).json(folder)
        if exists(spark, folder)
        else spark.createDataFrame([], schema)
    )


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Stream lines to a single UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    line_iter = iter(lines)
    with closing(fs.create(hadoop_path, True)) as stream:
        while chunk := list(islice(line_iter, _LINES_PER_WRITE)):
            stream.write("".join(f"{line}\n" for line in chunk).encode())


def create_text_atomically(spark: SparkSession, path: str, content: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    write_lines(spark, temp_path, [content])
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
