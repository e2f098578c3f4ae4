"""Streaming sinks that write to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoplens.operators.dedupe import get_latest_rows
from shoplens.sources import files
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.upsert_table import UpsertTable

# Maps a micro-batch and its batch id to the rows to write. A replayed batch must produce the same rows.
BatchTransform = Callable[[DataFrame, int], DataFrame]


def run_available_now(writer: DataStreamWriter, out: OutputFolder, name: str) -> None:
    """Process all data that has arrived since the checkpoint `name`, in as many micro-batches as needed."""
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=out.path(f"progress/{name}")
    )
    query.awaitTermination()


def append_stream(stream: DataFrame, out: OutputFolder, name: str) -> DataFrame:
    """Append a stream to the table `name`. The file sink's metadata log hides files from uncommitted batches."""
    run_available_now(
        stream.writeStream.format("parquet").option("path", out.path(name)), out, name
    )
    return out.spark.read.schema(stream.schema).parquet(out.path(name))


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    out: OutputFolder,
    name: str,
) -> None:
    """Call `process_batch` with each available micro-batch's updated rows, cached for reuse, and its batch id."""

    def process_with_cache(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process_batch(batch, batch_id)
        finally:
            batch.unpersist()

    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_with_cache),
        out,
        name,
    )


def append_batches(
    stream: DataFrame,
    transform: BatchTransform,
    schema: StructType,
    out: OutputFolder,
    name: str,
) -> DataFrame:
    """Apply `transform` to each micro-batch and append the result to the table `name`, in one directory per batch."""
    table = out.child(name)
    for_each_batch(
        stream,
        lambda batch, batch_id: table.write(
            f"batch-{batch_id}", transform(batch, batch_id)
        ),
        out,
        name,
    )
    completed_batches = filter(
        table.is_complete, files.list_names(out.spark, table.root)
    )
    return out.spark.read.schema(schema).parquet(*map(table.path, completed_batches))


def upsert_batches(
    stream: DataFrame,
    transform: BatchTransform,
    schema: StructType,
    keys: Sequence[str],
    out: OutputFolder,
    name: str,
) -> DataFrame:
    """Upsert each transformed micro-batch by key. The highest batch id takes precedence, so replays are idempotent."""
    versioned_schema = StructType(list(schema)).add("batch_id", "long")
    table = UpsertTable(
        out.child(name),
        versioned_schema,
        lambda df: get_latest_rows(df, keys, ["batch_id"]),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            transform(batch, batch_id).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
        )

    for_each_batch(stream, upsert_batch, out, name)
    return table.read().drop("batch_id")


def upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], out: OutputFolder, name: str
) -> DataFrame:
    """Upsert a streaming aggregation into the table `name`, writing only the groups that each micro-batch updated."""
    return upsert_batches(
        aggregates, lambda batch, _: batch, aggregates.schema, keys, out, name
    )
