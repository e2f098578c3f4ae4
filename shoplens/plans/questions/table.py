"""The cleaned product table shared by all research questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.columns import SHOP_METRICS, TARGET, get_existing_columns
from shoplens.functions.numbers import clip_lower
from shoplens.functions.text import word_count
from shoplens.operators.features import with_row_features
from shoplens.operators.filling import fill_zeros
from shoplens.operators.imputation import impute_from_neighbours
from shoplens.operators.scaling import Winsorizer, log_transform

FOLLOWERS = "total_follower"
UNIT_SCALE_COLUMNS = {"sold": TARGET, "followers": FOLLOWERS}


def build_analysis_table(products: DataFrame) -> DataFrame:
    """Clean the typed columns present in `products`, so each question processes only the columns it needs.

    Measures are winsorized and log-transformed as in the cleaning job, and missing follower counts are imputed.
    These columns are added when their source columns exist: `sold` and `followers` (winsorized but not
    log-transformed), `total_visuals`, `has_video` and `words` (the title's word count).
    """
    products = fill_zeros(products)
    if FOLLOWERS in products.columns:
        metric_cols = get_existing_columns(products, SHOP_METRICS)
        imputed_df = impute_from_neighbours(products, metric_cols, targets=[FOLLOWERS])
        products = imputed_df.drop(*[name for name in metric_cols if name != FOLLOWERS])
    winsorized_df = Winsorizer.fit(products).transform(products)
    derived_cols = {
        name: clip_lower(F.col(source), 0.0)
        for name, source in UNIT_SCALE_COLUMNS.items()
        if source in products.columns
    }
    if "product_name" in products.columns:
        derived_cols["words"] = word_count(F.col("product_name"))
    return with_row_features(
        log_transform(winsorized_df.withColumns(derived_cols)),
        ["total_visuals", "has_video"],
    )
