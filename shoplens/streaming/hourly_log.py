"""Stream history stored in files partitioned by hour instead of in the state store."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import collect_bounded, get_shuffle_partitions
from shoplens.sources import files
from shoplens.sources.outputs import OutputFolder

MAX_HOURS_PER_BATCH = 1_000_000


def hour_number(timestamp_col: str) -> Column:
    """Return the number of whole hours from 0001-01-01 to the timestamp, without time zone conversion."""
    return F.expr(
        f"timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01 00:00:00', {timestamp_col})"
    )


@dataclass(frozen=True)
class HourlyLog:
    """An append-only table partitioned by `hour`. However late a row arrives, only nearby partitions are read.

    Rows are tagged with their batch ID, and each batch reads only rows from earlier batches. Retries are therefore
    safe: a failed attempt leaves only duplicates of rows that the retried batch appends anyway.
    """

    folder: OutputFolder

    def add(
        self, batch_df: DataFrame, batch_id: int, hours_around: int = 0
    ) -> DataFrame:
        """Append a batch and return the distinct rows within `hours_around` of its hours, with an `is_new` flag."""
        tagged_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        batch_hours = collect_bounded(
            batch_df.select("hour").distinct(), MAX_HOURS_PER_BATCH, "hours in a batch"
        )
        offsets = range(-hours_around, hours_around + 1)
        history_df = self._read(
            {
                hour + offset
                for hour in batch_hours["hour"].to_pylist()
                for offset in offsets
            },
            tagged_df,
        )
        # Range partitioning writes a single file for most hours while spreading a skewed hour across many tasks.
        partitioned_df = tagged_df.repartitionByRange(
            get_shuffle_partitions(batch_df.sparkSession),
            "hour",
            F.xxhash64(*batch_df.columns),
        )
        partitioned_df.write.parquet(
            self.folder.root, mode="append", partitionBy="hour"
        )
        combined_df = tagged_df.unionByName(
            history_df.where(F.col("batch_id") < batch_id)
        )
        return combined_df.groupBy(*batch_df.columns).agg(
            (F.min("batch_id") == batch_id).alias("is_new")
        )

    def _read(self, hours: Iterable[int], template_df: DataFrame) -> DataFrame:
        partitions = set(files.list_names(self.folder.spark, self.folder.root))
        paths = [
            self.folder.path(name)
            for name in sorted(
                partitions.intersection(f"hour={hour}" for hour in hours)
            )
        ]
        reader = template_df.sparkSession.read.schema(template_df.schema).option(
            "basePath", self.folder.root
        )
        return reader.parquet(*paths) if paths else template_df.limit(0)
