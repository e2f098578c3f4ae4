"""Classify raw API responses and flatten their JSON bodies into typed columns.

Each parser is a projection of a response log, so it works for both batch and streaming reads. It keeps every
response, replaces `body` with the parsed attributes, and adds `outcome`. Only 'good' responses have attributes; the
rest keep their raw text in `failed_body`. Jobs must call `allow_duplicate_json_keys` before running a parser.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import repartition_if_needed
from shoplens.functions.json_values import (
    is_filled,
    is_not_null,
    json_flag,
    json_integer,
    json_list_length,
    json_number,
    json_text,
    parse_json_object,
)
from shoplens.functions.text import empty_to_null
from shoplens.operators.dedupe import get_latest_rows
from shoplens.sources.schemas import PERFORMANCE_FIELDS, REQUEST_FIELDS
from shoplens.sources.tables import read_table

GOOD = "good"
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

RECENCY_COLUMNS = ("fetched_at", "response_id")

# Response body schemas. Leaf fields are variants that are type-checked on extraction, and a
# section of the wrong type becomes null without affecting sibling fields. Detail bodies use a map
# because their video keys have no fixed names.
CATEGORY_BODY_SCHEMA = (
    "struct<data: array<struct<id: variant, name: variant, url_key: variant>>>"
)
LISTING_BODY_SCHEMA = "struct<data: array<struct<id: variant, name: variant, url_path: variant>>, paging: struct<last_page: variant>>"
DETAIL_BODY_SCHEMA = "map<string, variant>"
SPECIFICATIONS_SCHEMA = (
    "array<struct<attributes: array<struct<code: string, value: variant>>>>"
)
SHOP_BODY_SCHEMA = (
    "struct<data: struct<seller: "
    "struct<name: variant, review_count: variant, total_follower: variant, is_official: variant>>>"
)
PERFORMANCE_BODY_SCHEMA = (
    "struct<cancel_by_seller_rate_l4w: variant, cancel_by_seller_rate_l4w_status: variant, "
    "return_rate_l4w: variant, return_rate_l4w_status: variant>"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys. This is the only session setting the library modifies.

    Duplicate keys are valid JSON and the last value is used, but by default Spark rejects the whole body. The setting
    must remain enabled because Spark reads it only when a plan is executed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_bodies(responses: DataFrame, body_schema: str = "variant") -> DataFrame:
    """Parse the JSON string in `body` using `body_schema`, and add each response's `outcome`."""
    status = F.col("http_status")
    parsed_body = F.when(status == 200, parse_json_object(F.col("body"))).try_cast(
        body_schema
    )
    outcome = (
        F.when(status.isNull(), NO_ANSWER)
        .when(status != 200, HTTP_ERROR)
        .when(F.col("body").isNull(), BAD_BODY)
        .otherwise(GOOD)
    )
    # Exploding a one-element array blocks predicate pushdown, so downstream filters don't parse the body again.
    parsed_df = responses.withColumn("failed_body", F.col("body")).withColumn(
        "body", F.explode(F.array(parsed_body))
    )
    return parsed_df.withColumns(
        {"failed_body": F.expr("nvl2(body, NULL, failed_body)"), "outcome": outcome}
    )


def filter_successful(parsed_df: DataFrame) -> DataFrame:
    """Return the responses with status 200 and a well-formed, non-empty JSON object."""
    return parsed_df.where(F.col("outcome") == GOOD).drop(
        "outcome", "http_status", "failed_body"
    )


def get_failed_responses(parsed_df: DataFrame, log_name: str) -> DataFrame:
    """Return the distinct failed and malformed responses of `log_name` in raw form, with their `outcome`."""
    failed_df = parsed_df.where(F.col("outcome") != GOOD).withColumnRenamed(
        "failed_body", "body"
    )
    return failed_df.select(
        *RECENCY_COLUMNS, *REQUEST_FIELDS[log_name], "http_status", "outcome", "body"
    ).distinct()


def get_latest_successful(parsed_df: DataFrame, *request_keys: str) -> DataFrame:
    """Return the latest successful response for each request, even if a later attempt failed."""
    return get_latest_rows(filter_successful(parsed_df), request_keys, RECENCY_COLUMNS)


def _flatten(
    responses: DataFrame, body_schema: str, attributes: dict[str, Column]
) -> DataFrame:
    return parse_bodies(responses, body_schema).withColumns(attributes).drop("body")


def parse_categories(responses: DataFrame) -> DataFrame:
    """Extract `subcategories` from the top-level array, ignoring nested children."""

    def parse_subcategory(entry: Column) -> Column:
        return F.struct(
            json_integer(entry["id"]).alias("category_id"),
            json_text(entry["name"]).alias("category_name"),
            json_text(entry["url_key"]).alias("url_key"),
        )

    return _flatten(
        responses,
        CATEGORY_BODY_SCHEMA,
        {"subcategories": F.transform("body.data", parse_subcategory)},
    )


def parse_listing_pages(responses: DataFrame) -> DataFrame:
    """Extract `products` (the page's product objects with their 1-based list positions) and `last_page`."""

    def parse_product(entry: Column, index: Column) -> Column:
        fields = F.struct(
            (index + 1).alias("list_position"),
            json_integer(entry["id"]).alias("product_id"),
            json_text(entry["name"]).alias("product_name"),
            json_text(entry["url_path"]).alias("url_path"),
        )
        return F.when(entry.isNotNull(), fields)

    attributes = {
        "products": F.array_compact(F.transform("body.data", parse_product)),
        "last_page": json_number(F.col("body.paging.last_page")),
    }
    return _flatten(responses, LISTING_BODY_SCHEMA, attributes)


def _video_count(body: Column) -> Column:
    """Count videos across top-level keys containing 'video_url': an array's length, otherwise 1 if non-empty."""
    videos = F.map_values(F.map_filter(body, lambda key, _: key.rlike("(?i)video_url")))
    return F.aggregate(
        videos,
        F.lit(0),
        lambda acc, value: acc
        + F.coalesce(json_list_length(value), is_filled(value).cast("int")),
    )


def _extract_origin(specifications: Column) -> Column:
    """Return the value of the first attribute with code 'origin' across all specification sections."""
    attributes = F.flatten(
        F.array_compact(specifications.try_cast(SPECIFICATIONS_SCHEMA)["attributes"])
    )
    first_match = F.get(
        F.filter(attributes, lambda attribute: attribute["code"] == "origin"), 0
    )
    return empty_to_null(json_text(first_match["value"]))


def parse_details(responses: DataFrame) -> DataFrame:
    """Extract the fifteen offer attributes: prices, sales, ratings, flags, media, brand, origin and seller."""
    body = F.col("body")

    def get_nested(key: str, path: str) -> Column:
        return F.try_variant_get(body[key], f"$.{path}", "variant")

    attributes = {
        "price": json_number(body["price"]),
        "original_price": json_number(body["original_price"]),
        "discount_rate": json_number(body["discount_rate"]),
        "quantity_sold": json_number(body["all_time_quantity_sold"]),
        "rating_average": json_number(body["rating_average"]),
        "review_count": json_number(body["review_count"]),
        "is_return_policy": is_not_null(body["return_policy"]).cast("int"),
        "is_freeship_xtra": json_flag(
            get_nested("tracking_info", "amplitude.is_freeship_xtra")
        ),
        "is_authentic": json_flag(
            get_nested("tracking_info", "amplitude.is_authentic")
        ),
        "image_count": F.coalesce(json_list_length(body["images"]), F.lit(0)),
        "video_count": _video_count(body),
        "is_brand": is_filled(body["brand"]).cast("int"),
        "brand_name": json_text(get_nested("brand", "name")),
        "origin": _extract_origin(body["specifications"]),
        "store_id": json_integer(get_nested("current_seller", "id")),
    }
    return _flatten(responses, DETAIL_BODY_SCHEMA, attributes)


def parse_shops(responses: DataFrame) -> DataFrame:
    """Extract the store's name, review count, follower count and official flag."""
    seller = F.col("body.data.seller")
    attributes = {
        "store_name": json_text(seller["name"]),
        "store_review_count": json_number(seller["review_count"]),
        "total_follower": json_number(seller["total_follower"]),
        "is_official": json_flag(seller["is_official"]),
    }
    return _flatten(responses, SHOP_BODY_SCHEMA, attributes)


def parse_performance(responses: DataFrame) -> DataFrame:
    """Extract the store's cancellation and return rates for the last four weeks, and their statuses, as strings."""
    attributes = {
        name: json_text(F.col("body")[name.replace("_rate", "_rate_l4w")])
        for name in PERFORMANCE_FIELDS
    }
    return _flatten(responses, PERFORMANCE_BODY_SCHEMA, attributes)


PARSERS = {
    "category_responses": parse_categories,
    "listing_pages": parse_listing_pages,
    "product_details": parse_details,
    "shop_responses": parse_shops,
    "shop_performance": parse_performance,
}


def read_responses(spark: SparkSession, data_dir: str, log_name: str) -> DataFrame:
    """Read and parse the response log `log_name`."""
    allow_duplicate_json_keys(spark)
    return PARSERS[log_name](
        repartition_if_needed(read_table(spark, data_dir, log_name))
    )
