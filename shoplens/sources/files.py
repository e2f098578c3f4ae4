"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark writes this marker last, so its presence means the write completed. Writers enable it explicitly
# because some clusters disable it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_existing_path(spark: SparkSession, path: str):
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no file or folder at {path}.")
    return _resolve_path(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder `path` contains a `_SUCCESS` marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in the folder `path`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under `path`."""
    fs, hadoop_path = _resolve_existing_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups listed in a Parquet file's footer."""
    _, hadoop_path = _resolve_path(spark, unquote(uri))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders the caller has just created."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_existing_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
