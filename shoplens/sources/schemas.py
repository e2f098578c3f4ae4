"""Schemas for the input tables and the intermediate tables produced by the collection stages."""

LISTING_FIELDS = {
    "product_id": "bigint",
    "product_name": "string",
    "product_url": "string",
    "category_id": "bigint",
    "category_name": "string",
    "category_root_name": "string",
}
POSITION_FIELDS = {"page": "int", "list_position": "int"}
DETAIL_FIELDS = {
    "price": "double",
    "original_price": "double",
    "discount_rate": "double",
    "quantity_sold": "double",
    "rating_average": "double",
    "review_count": "double",
    "is_return_policy": "int",
    "is_freeship_xtra": "int",
    "is_authentic": "int",
    "image_count": "int",
    "video_count": "int",
    "is_brand": "int",
    "brand_name": "string",
    "origin": "string",
    "store_id": "bigint",
}
SHOP_FIELDS = {
    "store_name": "string",
    "store_review_count": "double",
    "total_follower": "double",
    "is_official": "int",
}
PERFORMANCE_FIELDS = {
    "cancel_by_seller_rate": "string",
    "cancel_by_seller_rate_status": "string",
    "return_rate": "string",
    "return_rate_status": "string",
}
PRODUCT_FIELDS = LISTING_FIELDS | DETAIL_FIELDS | SHOP_FIELDS | PERFORMANCE_FIELDS

# Request parameters recorded in each response log.
REQUEST_FIELDS = {
    "category_responses": {"root_id": "bigint"},
    "listing_pages": {"category_id": "bigint", "page": "int"},
    "product_details": {"product_id": "bigint", "spid": "string"},
    "shop_responses": {"store_id": "bigint", "product_id": "bigint", "spid": "string"},
    "shop_performance": {"store_id": "bigint"},
}
RESPONSE_LOGS = tuple(REQUEST_FIELDS)


def to_ddl(fields: dict[str, str]) -> str:
    """Format `fields` as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


TABLE_SCHEMAS = {
    "raw_products": f"row_id bigint, {to_ddl(PRODUCT_FIELDS)}, crawled_at timestamp_ntz",
    "csv_records": "record_id bigint, file_name string, record_text string",
    **{
        log_name: f"response_id bigint, fetched_at timestamp_ntz, {to_ddl(fields)}, http_status int, body string"
        for log_name, fields in REQUEST_FIELDS.items()
    },
    "saved_predictions": (
        "sample_id bigint, segment string, model string, "
        "quantity_sold_ground_truth double, quantity_sold_predicted double"
    ),
    "root_categories": "root_id bigint, root_name string",
    "category_groups": "root_name string, category_group string",
    "origin_aliases": "spelling string, country string",
}
