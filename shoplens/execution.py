"""Helpers for truncating lineage, collecting small results and running independent Spark actions concurrently."""

import pickle
import tempfile
import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.columns import ROW_ID, get_existing_columns
from shoplens.sources import files

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 12


class ResultTooLarge(ValueError):
    """Raised when a result that must be small, such as a vocabulary, exceeds its row limit."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoplens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so the result survives executor loss.

    Upstream shuffle files are no longer needed afterwards, but stay on disk until the JVM runs garbage
    collection. Set `release_shuffles` to delete them immediately when they are large.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if release_shuffles:
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect `df` as an Arrow table. Raise `ResultTooLarge` rather than truncate if it exceeds `limit` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ResultTooLarge(f"Expected at most {limit:,} {description}.")
    return table


def materialize_bounded(df: DataFrame, limit: int, description: str) -> DataFrame:
    """Eagerly compute a result of at most `limit` rows, so later plans can broadcast and reuse it cheaply."""
    return df.sparkSession.createDataFrame(
        collect_bounded(df, limit, description), df.schema
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as fitted values, that is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose cost is dominated by CPU rather than data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the scan would leave at least half of the cores idle.

    Large tables have more splits than cores and are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = df.rdd.getNumPartitions()
    if num_cores < 2 * num_tasks <= 4 * num_cores:
        # Spark creates one split per core for a mid-sized table, but only one split per Parquet row group has data.
        paths = df.inputFiles()
        if 0 < 2 * len(paths) <= num_cores and all(
            path.endswith(".parquet") for path in paths
        ):
            num_tasks = sum(
                files.count_row_groups(df.sparkSession, path) for path in paths
            )
    if 2 * num_tasks > num_cores:
        return df
    # Hash partitioning by id avoids the sort that round-robin partitioning needs to be deterministic.
    return df.repartition(num_cores, *get_existing_columns(df, (ROW_ID, "record_id")))


def broadcast_model(model: T) -> Callable[[], T]:
    """Broadcast `model` and return a loader for it. It is sent once per executor and deserialized once per task.

    The model's classes are pickled with it, since executors may not have this package installed.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(cloudpickle.dumps(model))
    cached_model = []

    def load() -> T:
        if not cached_model:
            cached_model.append(pickle.loads(broadcast.value))
        return cached_model[0]

    return load


def shared(compute: Callable[[str], T]) -> Callable[[str], T]:
    """Memoize `compute` with a per-key lock, so it runs once per key even when called concurrently."""
    cached, locks = cache(compute), {}

    def get(key: str) -> T:
        with locks.setdefault(key, threading.Lock()):
            return cached(key)

    return get


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
