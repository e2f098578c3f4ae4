"""Test helpers for the corpus operators: synthetic text, edge-case rows and simulated executor loss."""

import random
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "sk var tor gund hjem ul",
    "south": "la mi ro ce pa ñu",
    "east": "ша ко ви ль жу дн",
    "west": "wh ght eau xq oo zz",
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key id value size n rank node group label weight blob digest host path shard found _found _attached_key "
    "tied_for_first row_id _wanted"
).split()


@cache
def _vocabulary(lang: str) -> tuple[list[str], list[float]]:
    words = [
        "".join(parts)
        for length in (1, 2, 3, 4)
        for parts in product(SYLLABLES[lang].split(), repeat=length)
    ]
    return words, list(accumulate(1 / (rank + 3) for rank in range(len(words))))


def generate_words(seed: int, count: int, lang: str = "north") -> list[str]:
    """Sample words of a synthetic language from a Zipf-like distribution."""
    words, cum_weights = _vocabulary(lang)
    return random.Random(seed).choices(words, cum_weights=cum_weights, k=count)


def prose(seed: int, count: int = 100, lang: str = "north") -> str:
    """Generate synthetic text with twelve words per line."""
    words = generate_words(seed, count, lang)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def junk(seed: int, count: int = 100) -> str:
    """Generate deliberately low-quality synthetic text: symbol-heavy, all caps or a single repeated word."""
    words = generate_words(seed, count)
    return ("### ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * count))[
        seed % 3
    ]


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a two-partition documents DataFrame from (id, text) tuples, optionally followed by language and source."""
    rows_with_defaults = [(*row, *("north", "web")[len(row) - 2 :]) for row in rows]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        *((*row, row[1] and len(row[1]) or 0) for row in rows_with_defaults),
    ).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal ones, one with a dot and a backtick in its name, and a map."""
    extra_columns = {
        name: F.lit(f"own {name}") for name in (*CONFLICTING_COLUMN_NAMES, "odd.`name")
    }
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def collect_annotations(annotated: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by `doc_id`."""
    return [value for _, value in sorted(annotated.select("doc_id", column).collect())]


@contextmanager
def losing_executors(spark: SparkSession, every_jobs: int) -> Iterator[list[int]]:
    """Simulate executor loss by dropping all shuffle outputs and cached blocks mid-run, every `every_jobs` jobs.

    Yields a list that records the total job count at each loss.
    """
    context = spark.sparkContext._jsc
    stop_event = threading.Event()
    losses = []
    spark_env = context.sc().env()
    scheduler = context.sc().dagScheduler()

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            if (job_count := scheduler.numTotalJobs()) >= max(
                losses, default=0
            ) + every_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd in list(context.getPersistentRDDs().values()):
                    rdd.unpersist(False)
                losses.append(job_count)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield losses
        finally:
            stop_event.set()
        future.result()
