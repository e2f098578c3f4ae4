"""Derived product features. Input values are used as is, whether raw or capped and log-transformed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.columns import CATEGORY
from shoplens.functions.keywords import keyword_count, keyword_flags
from shoplens.functions.text import word_count
from shoplens.operators.joins import join_dimension

# Feature name -> (source columns, SQL expression).
ROW_FEATURES = {
    "reputation_score": (
        ("rating_average", "review_count"),
        "rating_average * log1p(review_count)",
    ),
    "trust_level": (
        ("is_official", "is_authentic", "is_brand"),
        "is_official + is_authentic + is_brand",
    ),
    "review_to_sold_ratio": (
        ("review_count", "quantity_sold"),
        "try_divide(review_count, coalesce(quantity_sold, 0) + 1)",
    ),
    "shop_potential": (
        ("store_review_count", "total_follower"),
        "coalesce(store_review_count, 0) + coalesce(total_follower, 0)",
    ),
    "total_visuals": (
        ("image_count", "video_count"),
        "coalesce(image_count, 0) + coalesce(video_count, 0)",
    ),
    "discount_amount": (
        ("original_price", "price"),
        "greatest(original_price - price, 0)",
    ),
    "has_video": (("video_count",), "if(video_count > 0, 1, 0)"),
}
NUMERIC_FEATURES = (
    "reputation_score",
    "trust_level",
    "review_to_sold_ratio",
    "shop_potential",
    "total_visuals",
    "discount_amount",
    "price_vs_category",
    "has_video",
)
TITLE_FEATURES = ("hot_keyword_count", "name_length", "name_word_count")

# Derived from units sold, so it must be excluded from models that predict sales to avoid target leakage.
LEAKING_FEATURES = ("review_to_sold_ratio",)


def with_row_features(
    df: DataFrame, feature_names: Iterable[str] = ROW_FEATURES
) -> DataFrame:
    """Add the requested features whose source columns exist in `df`. A pure projection, so safe for streaming."""
    available = set(df.columns)
    requested = {name: ROW_FEATURES[name] for name in feature_names}
    feature_exprs = {
        name: F.expr(formula)
        for name, (sources, formula) in requested.items()
        if available >= set(sources)
    }
    return df.withColumns(feature_exprs)


def category_prices(df: DataFrame) -> DataFrame | None:
    """Return the mean price per root category, or None if the category or price column is missing."""
    if not {CATEGORY, "price"} <= set(df.columns):
        return None
    return (
        df.dropna(subset=CATEGORY)
        .groupBy(CATEGORY)
        .agg(F.avg("price").alias("mean_price"))
    )


def with_relative_price(
    df: DataFrame, mean_prices: DataFrame | None = None
) -> DataFrame:
    """Add `price_vs_category`: price / (root category mean price + 1), or 1 if there is no category column.

    `mean_prices` is the output of `category_prices` and is computed from `df` if omitted.
    Categories missing from it yield null.
    """
    if "price" not in df.columns:
        return df
    if CATEGORY not in df.columns:
        return df.withColumn("price_vs_category", F.lit(1.0))
    means_df = (category_prices(df) if mean_prices is None else mean_prices).toDF(
        CATEGORY, "_mean_price"
    )
    relative_price = F.try_divide("price", F.col("_mean_price") + 1)
    return (
        join_dimension(df, means_df, [CATEGORY])
        .withColumn("price_vs_category", relative_price)
        .drop("_mean_price")
    )


def with_title_features(df: DataFrame) -> DataFrame:
    """Add the title's keyword count, keyword flags, character length and word count. All are 0 for a null title."""
    if "product_name" not in df.columns:
        return df
    title = F.coalesce("product_name", F.lit(""))
    return df.withColumns(
        {
            "hot_keyword_count": keyword_count(F.lower(title)),
            "keyword_flags": keyword_flags(F.lower(title)),
            "name_length": F.length(title),
            "name_word_count": word_count(title),
        }
    )
