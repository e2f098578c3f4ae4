"""Column names of the product table, grouped by role."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

ROW_ID = "row_id"
TARGET = "quantity_sold"
CATEGORY = "category_root_name"

ID_COLUMNS = ("product_id", "category_id", "store_id")
MEASURE_COLUMNS = (
    "price",
    "original_price",
    "discount_rate",
    "quantity_sold",
    "rating_average",
    "review_count",
    "image_count",
    "video_count",
    "store_review_count",
    "total_follower",
)
FLAG_COLUMNS = (
    "is_return_policy",
    "is_freeship_xtra",
    "is_authentic",
    "is_brand",
    "is_official",
)
RATE_COLUMNS = ("cancel_by_seller_rate", "return_rate")
SHOP_METRICS = ("store_review_count", "total_follower", *RATE_COLUMNS)

# Ratings are bounded, so they are never capped; the two short-tailed measures are capped but not log-transformed.
CAPPED_COLUMNS = tuple(name for name in MEASURE_COLUMNS if name != "rating_average")
LOG_SCALED_COLUMNS = tuple(
    name for name in CAPPED_COLUMNS if name not in ("discount_rate", "image_count")
)

UNKNOWN = "Unknown"


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df`, in the order given."""
    available = set(df.columns)
    return [name for name in names if name in available]


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier. Indicator column names come from seller text and may contain any character."""
    return "`" + name.replace("`", "``") + "`"
