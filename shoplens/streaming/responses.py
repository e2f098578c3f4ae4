"""Streaming jobs over the response logs of a running crawl.

Rows may arrive arbitrarily late, so no watermark could expire state. These jobs therefore avoid Spark's state store
and persist their state in tables, from which each micro-batch reads only the part it needs.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.dedupe import get_latest_rows
from shoplens.sources import responses
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.responses import (
    RECENCY_COLUMNS,
    get_failed_responses,
    filter_successful,
    parse_details,
    parse_shops,
    parse_bodies,
)
from shoplens.sources.schemas import DETAIL_FIELDS
from shoplens.sources.upsert_table import UpsertTable
from shoplens.streaming.hourly_log import HourlyLog, hour_number
from shoplens.streaming.sinks import append_batches, for_each_batch, upsert_batches

OFFER_KEY = ("product_id", "spid")
COUNTED_OUTCOMES = {
    "good": responses.GOOD,
    "http_errors": responses.HTTP_ERROR,
    "no_answer": responses.NO_ANSWER,
    "bad_bodies": responses.BAD_BODY,
}
HEALTH_KEY = ("endpoint", "fetch_date", "fetch_hour")
PAIR_KEY = (*OFFER_KEY, "store_id")
PAIRED_DETAIL_FIELDS = ("price", "quantity_sold")
PAIRED_SHOP_FIELDS = ("store_name", "total_follower", "is_official")


def track_offers(details: DataFrame, out: OutputFolder) -> DataFrame:
    """Upsert each offer's attributes from its latest successful response, and write failures to `failed_details`.

    The stored table is the only state. Recency is determined by fetch time, not arrival time.
    """
    responses.allow_duplicate_json_keys(out.spark)
    parsed = parse_details(details)
    offers = UpsertTable(
        out.child("offers"),
        filter_successful(parsed).schema,
        lambda df: get_latest_rows(df, OFFER_KEY, RECENCY_COLUMNS),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        out.write(
            f"failed_details/batch={batch_id}",
            get_failed_responses(batch, "product_details"),
        )
        offers.upsert(filter_successful(batch))

    for_each_batch(parsed, process_batch, out, "offers")
    return offers.read().select(*OFFER_KEY, "response_id", *DETAIL_FIELDS)


def monitor_health(logs: dict[str, DataFrame], out: OutputFolder) -> DataFrame:
    """Count deduplicated successful, failed and malformed responses per endpoint and hour.

    Each micro-batch recomputes the affected hours from their logged ids and outcomes. Response bodies are never stored.
    """
    responses.allow_duplicate_json_keys(out.spark)
    outcome_streams = [
        parse_bodies(log).select(
            F.lit(name).alias("endpoint"), *RECENCY_COLUMNS, "outcome"
        )
        for name, log in logs.items()
    ]
    stream = reduce(DataFrame.union, outcome_streams).withColumn(
        "hour", hour_number("fetched_at")
    )
    response_log = HourlyLog(out.child("seen_responses"))

    def recompute_counts(batch: DataFrame, batch_id: int) -> DataFrame:
        return _count_hourly_outcomes(response_log.add(batch, batch_id))

    return upsert_batches(
        stream,
        recompute_counts,
        _count_hourly_outcomes(stream).schema,
        HEALTH_KEY,
        out,
        "crawl_health",
    )


def join_details_with_shops(
    details: DataFrame, shops: DataFrame, out: OutputFolder
) -> DataFrame:
    """Join each successful detail response with its offer's successful shop responses fetched up to an hour later.

    Each micro-batch is joined with the logged responses from the same and adjacent hours, and appends the pairs in
    which at least one response is new.
    """
    responses.allow_duplicate_json_keys(out.spark)

    def prepare_join_side(
        parsed: DataFrame, fields: tuple[str, ...], is_detail: bool
    ) -> DataFrame:
        joinable = filter_successful(parsed).dropna(subset=PAIR_KEY)
        return joinable.selectExpr(
            f"{is_detail} AS is_detail", *RECENCY_COLUMNS, *PAIR_KEY, *fields
        )

    sides = prepare_join_side(
        parse_details(details), PAIRED_DETAIL_FIELDS, True
    ), prepare_join_side(parse_shops(shops), PAIRED_SHOP_FIELDS, False)
    stream = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .withColumn("hour", hour_number("fetched_at"))
    )
    response_log = HourlyLog(out.child("pairable_responses"))

    def join_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return _join_new_pairs(response_log.add(batch, batch_id, hours_around=1))

    schema = _join_new_pairs(stream.withColumn("is_new", F.lit(True))).schema
    return append_batches(stream, join_batch, schema, out, "detail_shop_pairs")


def _count_hourly_outcomes(outcomes: DataFrame) -> DataFrame:
    time_columns = F.to_date("fetched_at").alias("fetch_date"), F.hour(
        "fetched_at"
    ).alias("fetch_hour")
    return outcomes.groupBy("endpoint", *time_columns).agg(
        F.count("*").alias("responses"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in COUNTED_OUTCOMES.items()
        ],
    )


def _join_new_pairs(logged_responses: DataFrame) -> DataFrame:
    """Return the new detail-shop pairs. The join key includes the hour to limit skew from frequently fetched offers."""
    details = logged_responses.where("is_detail").selectExpr(
        "response_id AS detail_response_id",
        "fetched_at AS detail_at",
        "is_new AS detail_is_new",
        "explode(array(hour, hour + 1)) AS hour",
        *PAIR_KEY,
        *PAIRED_DETAIL_FIELDS,
    )
    shops = (
        logged_responses.where("NOT is_detail")
        .drop(*PAIRED_DETAIL_FIELDS)
        .withColumnRenamed("response_id", "shop_response_id")
    )
    return (
        details.join(shops, [*PAIR_KEY, "hour"])
        .where(
            "(detail_is_new OR is_new) AND fetched_at - detail_at BETWEEN INTERVAL 0 SECONDS AND INTERVAL 1 HOUR"
        )
        .select(
            "detail_response_id",
            "shop_response_id",
            *PAIR_KEY,
            *PAIRED_DETAIL_FIELDS,
            *PAIRED_SHOP_FIELDS,
        )
    )
