"""Entry points for the streaming jobs. They read a landing folder in which each table is a folder of incoming files.

Rerun a job with the same `out_dir`, for example from a scheduler, to update its table incrementally.
"""

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.inputs import LATEST_CRAWL_START
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.schemas import RESPONSE_LOGS
from shoplens.sources.tables import read_table, stream_table
from shoplens.streaming import products, responses


def follow_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each offer's latest attributes as detail responses arrive."""
    return responses.track_offers(
        stream_table(spark, data_dir, "product_details"),
        OutputFolder.open(spark, out_dir),
    )


def follow_crawl_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of successful, failed and malformed responses per endpoint."""
    log_streams = {name: stream_table(spark, data_dir, name) for name in RESPONSE_LOGS}
    return responses.monitor_health(log_streams, OutputFolder.open(spark, out_dir))


def follow_detail_shop_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join detail responses to the shop responses that follow them, as both streams arrive."""
    details_df, shops_df = (
        stream_table(spark, data_dir, name)
        for name in ("product_details", "shop_responses")
    )
    return responses.join_details_with_shops(
        details_df, shops_df, OutputFolder.open(spark, out_dir)
    )


def follow_category_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily price, discount and sales statistics per root category as crawled rows arrive."""
    stream_df = stream_table(spark, data_dir, "raw_products")
    return products.track_category_statistics(
        stream_df, OutputFolder.open(spark, out_dir)
    )


def follow_sales_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_from: str = LATEST_CRAWL_START,
) -> DataFrame:
    """Predict sales for incoming rows crawled at or after `new_from`, using a model trained on earlier rows."""
    static_df = read_table(spark, data_dir, "raw_products")
    stream_df = stream_table(spark, data_dir, "raw_products")
    return products.score_new_products(
        static_df, stream_df, OutputFolder.open(spark, out_dir), new_from
    )
