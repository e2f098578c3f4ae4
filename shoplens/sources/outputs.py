"""The output folder for a job's tables and reports."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shoplens.execution import run_concurrently, get_checkpoint_dir
from shoplens.sources import files
from shoplens.sources.csv_files import csv_writer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """Stores tables as Parquet folders, and reports and fitted parameters as small JSON files alongside them.

    A write overwrites only the named entry. The folder and its other contents are left untouched.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None) -> OutputFolder:
        """Open `out_dir`, defaulting to a new folder under the cluster's shared checkpoint directory."""
        root = out_dir or f"{get_checkpoint_dir(spark)}/shoplens-{uuid.uuid4().hex}"
        log.info("Writing to %s", root)
        return cls(spark, str(root))

    def path(self, name: str) -> str:
        """Return the path of the entry `name`."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> OutputFolder:
        """Return the subfolder `name`."""
        return OutputFolder(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the table `name` was fully written."""
        return files.is_complete(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table `name` and read it back, so downstream steps don't recompute it."""
        _with_overwrite_mode(df.write).parquet(
            self.path(name), partitionBy=partition_by
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite the table `name` with a folder of CSV files."""
        _with_overwrite_mode(csv_writer(df)).save(self.path(name))

    def write_all(
        self, builders: dict[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        written_dfs = run_concurrently(
            self.spark, [partial(build_and_write, name) for name in builders]
        )
        return dict(zip(builders, written_dfs, strict=True))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the table `name`. Raises FileNotFoundError if it is missing or only partially written."""
        if not self.is_complete(name):
            raise FileNotFoundError(f"There is no finished table at {self.path(name)}.")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def resume(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table `name` if a previous run completed it; otherwise build and write it."""
        if self.is_complete(name):
            log.info("Skipping %s, which is finished", self.path(name))
            return self.read(name)
        return self.write(name, build())

    def report(self, name: str, payload: dict) -> None:
        """Log `payload` and save it as `<name>.json`."""
        log.info("%s: %s", name, payload)
        files.write_text(
            self.spark,
            self.path(f"{name}.json"),
            json.dumps(payload, ensure_ascii=False, indent=2),
        )

    def has_report(self, name: str) -> bool:
        """Return whether the report `name` exists and was fully written."""
        try:
            self.read_report(name)
        except (FileNotFoundError, ValueError):
            return False
        return True

    def read_report(self, name: str) -> dict:
        """Load the payload saved by `report`."""
        return json.loads(files.read_text(self.spark, self.path(f"{name}.json")))

    def has_finished(self, name: str, run_params: dict) -> bool:
        """Return whether the last run recorded as `name` completed with the same `run_params`."""
        return self.has_report(name) and self.read_report(name) == json.loads(
            json.dumps(run_params | {"finished": True})
        )

    @contextmanager
    def working_on(self, name: str, run_params: dict) -> Iterator[None]:
        """Record the run as unfinished while its outputs are being overwritten, and as finished on success."""
        self.report(name, run_params | {"finished": False})
        yield
        self.report(name, run_params | {"finished": True})


def _with_overwrite_mode(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.mode("overwrite").options(
        partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
    )
