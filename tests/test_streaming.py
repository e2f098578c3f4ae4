"""Tests for streaming jobs covering restarts, late and duplicate rows, and micro-batch replay."""

import math
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shoplens.sources.tables import read_table
from shoplens.streaming import jobs
from shoplens.streaming.hourly_log import HourlyLog
from shoplens.streaming.products import SalesScorer
from tests.support import (
    make_arrow_table,
    create_df,
    make_product_row,
    make_response_row,
    collect_sorted,
)

OFFER = {"product_id": 1, "spid": "1"}
RECENT_TIMESTAMP = datetime(2024, 3, 25)


@pytest.fixture
def run_with_crash(spark, tmp_path, out) -> Callable[..., DataFrame]:
    """Return a runner that writes each input batch to the landing directory and runs the job after each write.

    The last checkpoint commit is deleted before each restart to simulate a crash and force a micro-batch replay.
    """

    def run(
        job: Callable[..., DataFrame], *batches: dict[str, list[dict]]
    ) -> DataFrame:
        for batch_index, batch in enumerate(batches):
            for table_name, rows in batch.items():
                table_dir = tmp_path / "landing" / f"{table_name}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    make_arrow_table(table_name, rows),
                    table_dir / f"{batch_index}.parquet",
                )
            for commit_file in Path(out.path("progress")).glob(
                f"*/commits/*{batch_index - 1}*"
            ):
                commit_file.unlink()
            result_df = job(spark, str(tmp_path / "landing"), out.root)
        return result_df

    return run


def test_late_or_failed_response_does_not_overwrite_offer(run_with_crash, spark, out):
    first_batch = [
        make_response_row(1, {"price": 2}, minute=20, **OFFER),
        make_response_row(2, {"price": 5}, product_id=1, spid=None),
        make_response_row(3, "{}", minute=30, **OFFER),
    ]
    second_batch = [
        make_response_row(4, {"price": 1}, minute=10, **OFFER),
        make_response_row(5, {"price": 3}, minute=40, status=500, **OFFER),
        make_response_row(6, {"price": 6}, product_id=1, spid=None),
    ]
    offers_df = run_with_crash(
        jobs.follow_offers,
        {"product_details": first_batch},
        {"product_details": second_batch},
    )
    assert collect_sorted(offers_df.select("spid", "response_id", "price")) == [
        (None, 6, 6),
        ("1", 1, 2),
    ]
    failed_df = spark.read.parquet(out.path("failed_details"))
    assert collect_sorted(failed_df.select("response_id", "outcome")) == [
        (3, "bad_body"),
        (5, "http_error"),
    ]


def test_crawl_health_counts_deduplicated_responses_by_event_hour(run_with_crash):
    valid_response = make_response_row(1, {"a": 1}, minute=59, **OFFER)
    first_batch = {
        "product_details": [
            valid_response,
            make_response_row(2, None, minute=5000, status=None, **OFFER),
        ]
    }
    second_batch = {
        "product_details": [valid_response, make_response_row(3, "[]", **OFFER)],
        "shop_performance": [
            make_response_row(1, {"a": 1}, minute=60, status=429, store_id=1)
        ],
    }
    assert collect_sorted(
        run_with_crash(jobs.follow_crawl_health, first_batch, second_batch)
    ) == [
        ("product_details", date(2024, 4, 1), 0, 2, 1, 0, 0, 1),
        ("product_details", date(2024, 4, 4), 11, 1, 0, 0, 1, 0),
        ("shop_performance", date(2024, 4, 1), 1, 1, 0, 1, 0, 0),
    ]


def test_joins_details_to_shop_responses_within_following_hour(run_with_crash):
    def make_detail_row(response_id: int, minute: float) -> dict:
        return make_response_row(
            response_id, {"current_seller": {"id": 9}}, minute, **OFFER
        )

    def make_shop_row(response_id: int, minute: float, store_id: int = 9) -> dict:
        return make_response_row(
            response_id, {"data": None}, minute, store_id=store_id, **OFFER
        )

    first_batch = {
        "product_details": [make_detail_row(1, 30)],
        "shop_responses": [
            make_shop_row(1, 30),
            make_shop_row(2, 29.99),
            make_shop_row(3, 40, 8),
        ],
    }
    second_batch = {
        "product_details": [make_detail_row(1, 30), make_detail_row(2, 0)],
        "shop_responses": [make_shop_row(4, 90), make_shop_row(5, 90.001)],
    }
    pairs_df = run_with_crash(jobs.follow_detail_shop_pairs, first_batch, second_batch)
    assert collect_sorted(
        pairs_df.select("detail_response_id", "shop_response_id")
    ) == [(1, 1), (1, 4), (2, 1), (2, 2)]


def test_late_rows_update_statistics_for_their_event_date(run_with_crash):
    first_batch = [
        make_product_row(1, price=10.0, quantity_sold=9.0, discount_rate=5.0),
        make_product_row(2, crawled_at=RECENT_TIMESTAMP),
    ]
    second_batch = [
        make_product_row(3, price=30.0),
        make_product_row(4, price=math.nan, discount_rate=math.nan),
    ]
    daily_stats_df = run_with_crash(
        jobs.follow_category_statistics,
        {"raw_products": first_batch},
        {"raw_products": second_batch},
    )
    assert collect_sorted(daily_stats_df) == [
        ("Books", date(2024, 3, 4), 3, 1, 1, 20, 10, 30, 3),
        ("Books", date(2024, 3, 25), 1, 1, 0, None, None, None, 0),
    ]


def test_new_rows_are_scored_exactly_once_with_saved_model(
    run_with_crash, spark, tmp_path, out
):
    training_rows = [
        make_product_row(
            row_id, review_count=float(row_id), quantity_sold=float(row_id)
        )
        for row_id in range(50)
    ]
    first_batch = [
        *training_rows,
        make_product_row(
            50, review_count=20.0, quantity_sold=20.0, crawled_at=RECENT_TIMESTAMP
        ),
    ]
    second_batch = [
        make_product_row(51, crawled_at=RECENT_TIMESTAMP),
        make_product_row(52, quantity_sold=1e9),
    ]
    scored_rows = collect_sorted(
        run_with_crash(
            jobs.follow_sales_scores,
            {"raw_products": first_batch},
            {"raw_products": second_batch},
        )
    )
    assert scored_rows[0] == pytest.approx((50, math.log(21), math.log(21)), rel=0.01)
    new_rows_df = read_table(spark, str(tmp_path / "landing"), "raw_products").where(
        "row_id IN (50, 51)"
    )
    assert scored_rows == collect_sorted(SalesScorer.load(out).score(new_rows_df))


def test_scoring_is_deferred_until_training_data_arrives(spark, tmp_path, out):
    table_dir = tmp_path / "raw_products.parquet"
    table_dir.mkdir()
    training_rows = [
        make_product_row(row_id, quantity_sold=float(row_id)) for row_id in range(50)
    ]
    scored_ids_per_run = []
    for batch_index, rows in enumerate(
        [
            [make_product_row(50, crawled_at=RECENT_TIMESTAMP)],
            [*training_rows, make_product_row(51, crawled_at=RECENT_TIMESTAMP)],
        ]
    ):
        pq.write_table(
            make_arrow_table("raw_products", rows), table_dir / f"{batch_index}.parquet"
        )
        scored_ids_per_run.append(
            collect_sorted(
                jobs.follow_sales_scores(spark, str(tmp_path), out.root).select(
                    "row_id"
                )
            )
        )
    assert scored_ids_per_run == [[], [(50,), (51,)]]


def test_hourly_log_prunes_partitions_and_deduplicates_rows_three_days_late(spark, out):
    hourly_log = HourlyLog(out)
    schema = "response_id bigint, hour bigint"
    hourly_log.add(
        create_df(spark, schema, (1, 0), (2, 1), (3, 2), (4, 72)), batch_id=0
    )
    for _attempt in range(2):
        logged_df = hourly_log.add(
            create_df(spark, schema, (1, 0), (5, 0), (5, 0)), batch_id=1, hours_around=1
        )
        assert collect_sorted(logged_df) == [(1, 0, False), (2, 1, False), (5, 0, True)]
        assert {Path(path).parent.name for path in logged_df.inputFiles()} == {
            "hour=0",
            "hour=1",
        }


def test_no_rows_are_scored_without_training_data(run_with_crash):
    assert (
        run_with_crash(
            jobs.follow_sales_scores,
            {"raw_products": [make_product_row(1, crawled_at=RECENT_TIMESTAMP)]},
        ).count()
        == 0
    )


def test_supports_single_file_table_as_streaming_source(spark, odd_dir, out):
    stats_df = jobs.follow_category_statistics(spark, odd_dir, out.root)
    assert (
        stats_df.groupBy().sum("row_count").first()[0]
        == read_table(spark, odd_dir, "raw_products").count()
    )
