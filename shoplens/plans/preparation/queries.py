"""Preparation queries: cleaning, feature engineering, encoding, splitting and scaling, as single steps and full jobs."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.columns import (
    CAPPED_COLUMNS,
    CATEGORY,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    RATE_COLUMNS,
    ROW_ID,
    SHOP_METRICS,
    TARGET,
)
from shoplens.execution import create_local_df, repartition_if_needed
from shoplens.functions.text import normalize_text
from shoplens.operators import features
from shoplens.operators.encoding import OneHotEncoder
from shoplens.operators.filling import TEXT_FILL_COLUMNS, TextImputer, fill_zeros
from shoplens.operators.imputation import impute_from_neighbours
from shoplens.operators.origins import (
    format_countries,
    compare_separator_counts,
    find_unknown_spellings,
    with_countries,
)
from shoplens.operators.scaling import (
    Winsorizer,
    MinMaxScaler,
    Standardizer,
    cap_and_log,
    log_transform,
)
from shoplens.operators.splitting import SEED, TEST, TRAIN, with_split
from shoplens.plans.inputs import (
    LATEST_CRAWL_START,
    is_crawled_since,
    read_raw_products,
    read_typed_columns,
)
from shoplens.plans.options import DEFAULT_OPTIONS, JobOptions
from shoplens.plans.preparation.stages import PreparationPipeline, fit_origin_encoder
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.tables import read_table


def clean_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job: impute missing values, cap outliers and standardise origins."""
    pipeline = PreparationPipeline.restartable(spark, data_dir, out_dir)
    return pipeline.clean(
        read_raw_products(spark, data_dir), _read_origin_aliases(spark, data_dir)
    ).drop("countries")


def build_processed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the feature job: build an all-numeric table with eleven derived features and encoded category and origin."""
    pipeline = PreparationPipeline.restartable(spark, data_dir, out_dir)
    pipeline.clean(
        read_raw_products(spark, data_dir), _read_origin_aliases(spark, data_dir)
    )
    return pipeline.with_flag_arrays(pipeline.process())


def prepare_train_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Preprocess raw products into scaled train and test rows, resuming from the last completed stage."""
    pipeline = PreparationPipeline.restartable(spark, data_dir, out_dir)
    train_df, test_df = pipeline.run(
        read_raw_products(spark, data_dir),
        _read_origin_aliases(spark, data_dir),
        options,
    )
    combined_df = train_df.withColumn("split", F.lit(TRAIN)).union(
        test_df.withColumn("split", F.lit(TEST))
    )
    return pipeline.with_flag_arrays(combined_df).selectExpr(
        ROW_ID, "split", f"* EXCEPT ({ROW_ID}, split)"
    )


def knn_impute_shop_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing shop reviews, followers and rates from the five nearest neighbours."""
    return impute_from_neighbours(
        read_typed_columns(spark, data_dir, ROW_ID, *SHOP_METRICS), SHOP_METRICS
    )


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing brands, origins, store names and grades."""
    products = read_typed_columns(
        spark, data_dir, ROW_ID, "store_id", *RATE_COLUMNS, *TEXT_FILL_COLUMNS
    )
    return (
        TextImputer.fit(products).transform(products).select(ROW_ID, *TEXT_FILL_COLUMNS)
    )


def winsorize_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize nine measures at the 1st and 99th percentiles and log-transform the long-tailed ones."""
    return cap_and_log(
        fill_zeros(read_typed_columns(spark, data_dir, ROW_ID, *CAPPED_COLUMNS))
    )


def normalize_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise titles and origins so that equivalent strings compare equal."""
    return _read_text_columns(spark, data_dir, "product_name", "origin").select(
        ROW_ID,
        normalize_text(F.col("product_name")).alias("name_text"),
        normalize_text(F.col("origin")).alias("origin_text"),
    )


def canonical_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text origin to a sorted list of canonical country names."""
    labelled_df = with_countries(
        read_table(spark, data_dir, "raw_products"),
        _read_origin_aliases(spark, data_dir),
    )
    return labelled_df.select(
        ROW_ID,
        "countries",
        format_countries(F.col("countries")).alias("origin"),
        "unmatched",
    )


def unknown_origin_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the origin spellings missing from the alias table, to help prioritise new aliases."""
    return find_unknown_spellings(
        read_table(spark, data_dir, "raw_products"),
        _read_origin_aliases(spark, data_dir),
    )


def origin_separator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product counts per country across the separators used to split origins."""
    return compare_separator_counts(
        read_table(spark, data_dir, "raw_products"),
        _read_origin_aliases(spark, data_dir),
    )


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reputation, trust, shop reach, visual, discount and relative price features for each product."""
    products = read_typed_columns(
        spark, data_dir, ROW_ID, CATEGORY, *MEASURE_COLUMNS, *FLAG_COLUMNS
    )
    return features.with_row_features(features.with_relative_price(products)).select(
        ROW_ID, *features.NUMERIC_FEATURES
    )


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and marketing keyword features for each title."""
    features_df = features.with_title_features(
        _read_text_columns(spark, data_dir, "product_name")
    )
    return features_df.drop("product_name")


def one_hot_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the root category with the first level as the baseline, and save the levels."""
    products = read_table(spark, data_dir, "raw_products")
    encoder = OneHotEncoder.fit(products, CATEGORY)
    OutputFolder.open(spark, out_dir).report("category_levels", asdict(encoder))
    return products.select(
        ROW_ID,
        encoder.flags().alias("category_flags"),
        encoder.flag_name().alias("flag_name"),
    )


def encode_origins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode origins, pooling countries found on at most 2% of products, and save the labels and shares."""
    origins = canonical_origins(spark, data_dir)
    encoder = fit_origin_encoder(origins)
    output = OutputFolder.open(spark, out_dir)
    output.report("origin_labels", asdict(encoder))
    shares = {
        label: {"share": share, "kept": label in encoder.frequent}
        for label, share in encoder.shares.items()
    }
    output.report("origin_shares", shares)
    return origins.select(
        ROW_ID, encoder.flags().alias("origin_flags"), encoder.others().alias("others")
    )


def origin_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's share of products and whether it gets its own indicator column."""
    encoder = fit_origin_encoder(canonical_origins(spark, data_dir))
    rows = [
        (label, share, label in encoder.frequent)
        for label, share in encoder.shares.items()
    ]
    return create_local_df(
        spark, rows, "country string, share double, has_flag boolean"
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    test_share: float = 0.2,
) -> DataFrame:
    """Create a reproducible random train/validation/test split and write all columns, partitioned by split."""
    split_df = with_split(
        repartition_if_needed(read_table(spark, data_dir, "raw_products")),
        test_share,
        validation_share=0.2,
        seed=seed,
    )
    return (
        OutputFolder.open(spark, out_dir)
        .write("splits", split_df, partition_by="split")
        .select(ROW_ID, "split")
    )


def standardize_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale the measures to zero mean and unit variance, and save the fitted means and standard deviations."""
    measures = read_typed_columns(spark, data_dir, ROW_ID, *MEASURE_COLUMNS)
    scaler = Standardizer.fit(measures, MEASURE_COLUMNS)
    OutputFolder.open(spark, out_dir).report("standardizer", asdict(scaler))
    return scaler.transform(measures)


def apply_fitted_scaling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_from: str = LATEST_CRAWL_START,
) -> DataFrame:
    """Fit and save the winsorizer and scaler on crawls before `new_from`, then apply them to all rows."""
    output = OutputFolder.open(spark, out_dir)
    products = fill_zeros(
        read_typed_columns(spark, data_dir, ROW_ID, "crawled_at", *CAPPED_COLUMNS)
    )
    products = products.select(
        ROW_ID, is_crawled_since(new_from).alias("is_new"), *CAPPED_COLUMNS
    )

    historical_df = products.where("NOT is_new")
    winsorizer = Winsorizer.fit(historical_df)
    output.report("caps", asdict(winsorizer))
    scaled_columns = [name for name in CAPPED_COLUMNS if name != TARGET]
    output.report(
        "ranges",
        asdict(
            MinMaxScaler.fit(
                log_transform(winsorizer.transform(historical_df)), scaled_columns
            )
        ),
    )

    winsorizer = Winsorizer(**output.read_report("caps"))
    scaler = MinMaxScaler(**output.read_report("ranges"))
    return scaler.transform(log_transform(winsorizer.transform(products)))


def _read_origin_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "origin_aliases")


def _read_text_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "raw_products").select(ROW_ID, *columns)
    )
