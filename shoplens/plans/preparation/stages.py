"""The three preparation stages: cleaning, feature engineering and encoding, and splitting and scaling."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.columns import (
    CAPPED_COLUMNS,
    CATEGORY,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    ROW_ID,
    SHOP_METRICS,
    UNKNOWN,
    get_existing_columns,
)
from shoplens.execution import run_concurrently, repartition_if_needed
from shoplens.operators import encoding, features
from shoplens.operators.coercion import (
    rate_divisors,
    apply_rate_divisors,
    cast_product_columns,
    nullify_non_finite,
)
from shoplens.operators.encoding import MultiLabelEncoder, OneHotEncoder
from shoplens.operators.filling import (
    ZERO_FILL_COLUMNS,
    TEXT_FILL_COLUMNS,
    TextImputer,
    fill_zeros,
)
from shoplens.operators.imputation import DonorPool
from shoplens.operators.origins import OTHER, format_countries, build_origin_labeller
from shoplens.operators.profile import column_counts
from shoplens.operators.scaling import Winsorizer, MinMaxScaler, log_transform
from shoplens.operators.splitting import TEST, TRAIN, with_split
from shoplens.plans.inputs import open_resumable_output
from shoplens.plans.options import DEFAULT_OPTIONS, JobOptions
from shoplens.sources.outputs import OutputFolder

CLEANED = "cleaned"
PROCESSED = "processed"
FULL = "full"
IMPUTATION_STEPS = {
    "zeros": ZERO_FILL_COLUMNS,
    "neighbours": SHOP_METRICS,
    "texts": TEXT_FILL_COLUMNS,
}
# The only columns needed to fit the cleaning steps.
FIT_INPUT_COLUMNS = tuple(
    dict.fromkeys(
        (ROW_ID, "store_id", *CAPPED_COLUMNS, *SHOP_METRICS, *TEXT_FILL_COLUMNS)
    )
)


@dataclass(frozen=True)
class PreparationPipeline:
    """Resumable pipeline that saves each stage's table and fitted parameters to `out` and skips completed stages."""

    out: OutputFolder

    @classmethod
    def restartable(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> PreparationPipeline:
        """Create a pipeline that can resume a previous run in `out_dir` on the same input tables."""
        return cls(
            open_resumable_output(
                spark, data_dir, out_dir, "raw_products", "origin_aliases"
            )
        )

    def clean(self, raw_df: DataFrame, aliases: DataFrame) -> DataFrame:
        """Impute missing values, cap outliers and standardise origins. Rules for absent columns are skipped.

        The cleaned table also stores each origin as an array in `countries`.
        """
        if self.out.is_complete(CLEANED) and self.out.has_report("filled_values"):
            return self.out.read(CLEANED)
        divisors = rate_divisors(raw_df)
        self.out.report("rate_divisors", divisors)
        typed_df = cast_product_columns(apply_rate_divisors(raw_df, divisors))
        tasks = [
            lambda: self.out.write(CLEANED, self._cleaned(typed_df, aliases)),
            lambda: _count_missing_by_column(typed_df),
        ]
        cleaned_df, missing_before = run_concurrently(self.out.spark, tasks)
        imputed_df = cleaned_df.selectExpr(
            *get_existing_columns(cleaned_df, chain(*IMPUTATION_STEPS.values()))
        )
        self.out.report(
            "filled_values",
            _build_imputation_report(
                missing_before, _count_missing_by_column(imputed_df)
            ),
        )
        return cleaned_df

    def process(self) -> DataFrame:
        """Select the cleaned table's numeric columns, add derived features, and encode category and origin."""
        return self.out.resume(
            PROCESSED, lambda: self._processed(self.out.read(CLEANED))
        )

    def split_and_scale(
        self, options: JobOptions = DEFAULT_OPTIONS
    ) -> tuple[DataFrame, DataFrame]:
        """Return the train and test tables, min-max scaled by the training ranges. Unscaled rows are saved as `full`.

        An existing split is recomputed if it was created with different options.
        """
        split_params = {
            name: getattr(options, name)
            for name in ("target", "unscaled", "seed", "test_share")
        }
        is_current = self.out.has_finished("split", split_params)
        if not (is_current and all(map(self.out.is_complete, (FULL, TRAIN, TEST)))):
            with self.out.working_on("split", split_params):
                full_df = with_split(
                    self.out.read(PROCESSED), options.test_share, seed=options.seed
                )
                unscaled_cols = [
                    options.target,
                    *options.unscaled,
                    *chain(*self.flag_columns().values()),
                ]
                tables = scale_train_test(full_df, unscaled_cols, self.out) | {
                    FULL: full_df
                }
                pending_tables = [
                    name
                    for name in tables
                    if not (is_current and self.out.is_complete(name))
                ]
                self.out.write_all(
                    {name: partial(tables.get, name) for name in pending_tables}
                )
        return self.out.read(TRAIN), self.out.read(TEST)

    def run(
        self,
        raw_df: DataFrame,
        aliases: DataFrame,
        options: JobOptions = DEFAULT_OPTIONS,
    ) -> tuple[DataFrame, DataFrame]:
        """Run all stages, resuming from the last completed table."""
        self.clean(raw_df, aliases)
        self.process()
        return self.split_and_scale(options)

    def transform(
        self, raw_df: DataFrame, aliases: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Apply the fitted pipeline to new raw rows, returning `key_cols` and the processed table's columns.

        Donors, means, caps, category prices and levels are loaded, not refitted, so rows are transformed independently.
        String-typed rates use the saved divisors; a divisor is only inferred from the new rows if none was saved.
        """
        divisors = (
            self.out.read_report("rate_divisors")
            if self.out.has_report("rate_divisors")
            else {}
        )
        products = _fill_defaults(
            cast_product_columns(apply_rate_divisors(raw_df, divisors))
        )
        tasks = [
            lambda: DonorPool.load(self.out).imputer(others=products),
            partial(_build_origin_step, products, aliases),
        ]
        imputer, labeller = run_concurrently(self.out.spark, tasks)
        cleaned_df = labeller(
            log_transform(
                Winsorizer(**self.out.read_report("caps")).transform(imputer(products))
            )
        )
        return self._feature_steps(cleaned_df, key_cols)["encoded"]

    def scaled(self, processed_df: DataFrame) -> DataFrame:
        """Scale new processed rows using the saved training ranges."""
        scaler = MinMaxScaler(**self.out.read_report("ranges"))
        return scaler.transform(
            nullify_non_finite(processed_df, as_double=list(scaler.ranges))
        )

    def flag_columns(self) -> dict[str, dict[str, str]]:
        """Map stored column names to original flag names, for each of `category_flags` and `origin_flags`."""
        return self.out.read_report("encoding")["flag_columns"]

    def with_flag_arrays(self, df: DataFrame) -> DataFrame:
        """Pack a stored table's flag columns into two array columns to give it a fixed schema."""
        for array_col, columns in self.flag_columns().items():
            df = encoding.pack_flags(df, array_col, list(columns))
        return df

    def _cleaned(self, typed_df: DataFrame, aliases: DataFrame) -> DataFrame:
        """Fit the cleaning steps on a narrow projection, then apply them. The products are scanned twice."""
        products = _fill_defaults(typed_df)
        fit_df = self.out.write(
            "cleaning_inputs",
            products.selectExpr(*get_existing_columns(products, FIT_INPUT_COLUMNS)),
        )
        imputed_capped_cols = [name for name in CAPPED_COLUMNS if name in SHOP_METRICS]

        def fit_imputer_and_winsorizer() -> tuple[Callable[..., DataFrame], Winsorizer]:
            donors = DonorPool.of(fit_df, get_existing_columns(fit_df, SHOP_METRICS))
            impute, _ = run_concurrently(
                self.out.spark, [donors.imputer, partial(donors.save, self.out)]
            )
            return impute, Winsorizer.fit(impute(fit_df), imputed_capped_cols)

        (knn_imputer, imputed_winsorizer), text_imputer, winsorizer, labeller = (
            run_concurrently(
                self.out.spark,
                [
                    fit_imputer_and_winsorizer,
                    lambda: TextImputer.fit(fit_df),
                    lambda: Winsorizer.fit(fit_df.drop(*imputed_capped_cols)),
                    lambda: _build_origin_step(fit_df, aliases),
                ],
            )
        )
        winsorizer = Winsorizer(winsorizer.limits | imputed_winsorizer.limits)
        self.out.report("caps", asdict(winsorizer))
        imputed_df = text_imputer.transform(
            knn_imputer(repartition_if_needed(products), demand=fit_df), demand=fit_df
        )
        return labeller(log_transform(winsorizer.transform(imputed_df)))

    def _processed(self, cleaned_df: DataFrame) -> DataFrame:
        category_prices = features.category_prices(cleaned_df)
        _, category_encoder, origin_encoder = run_concurrently(
            self.out.spark,
            [
                lambda: (
                    None
                    if category_prices is None
                    else self.out.write("category_prices", category_prices)
                ),
                lambda: (
                    OneHotEncoder.fit(cleaned_df, CATEGORY)
                    if CATEGORY in cleaned_df.columns
                    else None
                ),
                lambda: (
                    fit_origin_encoder(cleaned_df)
                    if "countries" in cleaned_df.columns
                    else None
                ),
            ],
        )
        encoder_params, flag_names = {}, {}
        if category_encoder:
            encoder_params["categories"], flag_names["category_flags"] = (
                asdict(category_encoder),
                category_encoder.flag_names,
            )
        if origin_encoder:
            encoder_params["origins"] = asdict(origin_encoder)
            flag_names["origin_flags"] = [
                f"origin_{label}" for label in origin_encoder.frequent
            ]
        flag_columns = {
            array_col: dict(
                zip(encoding.deduplicate_column_names(names), names, strict=True)
            )
            for array_col, names in flag_names.items()
        }
        self.out.report("encoding", encoder_params | {"flag_columns": flag_columns})
        step_outputs = self._feature_steps(cleaned_df, [ROW_ID])
        self.out.report(
            "column_counts",
            {step: len(df.columns) for step, df in step_outputs.items()},
        )
        return step_outputs["encoded"]

    def _feature_steps(
        self, cleaned_df: DataFrame, key_cols: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Return the DataFrame after each step from cleaned to encoded, using the saved category prices and encoders."""
        base_cols = [
            *key_cols,
            *(
                name
                for name in cleaned_df.columns
                if name in (*MEASURE_COLUMNS, *FLAG_COLUMNS)
            ),
        ]
        categorical_cols = get_existing_columns(cleaned_df, [CATEGORY, "countries"])
        projected_df = cleaned_df.selectExpr(
            *base_cols,
            *categorical_cols,
            *get_existing_columns(cleaned_df, ["product_name"]),
        )
        category_prices = (
            self.out.read("category_prices")
            if self.out.is_complete("category_prices")
            else None
        )
        relative_price_df = features.with_relative_price(projected_df, category_prices)
        features_df = features.with_title_features(
            features.with_row_features(relative_price_df)
        )
        derived_cols = get_existing_columns(
            features_df, features.NUMERIC_FEATURES + features.TITLE_FEATURES
        )
        encoded_df = features_df = features_df.selectExpr(
            *base_cols, *categorical_cols, *derived_cols
        )

        encoder_params = self.out.read_report("encoding")
        if "categories" in encoder_params:
            encoded_df = encoded_df.withColumn(
                "category_flags", OneHotEncoder(**encoder_params["categories"]).flags()
            )
        if "origins" in encoder_params:
            origin_encoder = MultiLabelEncoder(**encoder_params["origins"])
            encoded_df = encoded_df.withColumns(
                {
                    "others": origin_encoder.others(),
                    "origin_flags": origin_encoder.flags(),
                }
            )
        for array_col, columns in encoder_params["flag_columns"].items():
            encoded_df = encoding.unpack_flags(encoded_df, array_col, list(columns))
        return {
            "cleaned": cleaned_df,
            "reduced": projected_df,
            "featured": features_df,
            "encoded": encoded_df.drop(*categorical_cols),
        }


def scale_train_test(
    full_df: DataFrame, unscaled_cols: Sequence[str], output: OutputFolder
) -> dict[str, DataFrame]:
    """Return the train and test rows by `split`, min-max scaled by the training ranges, which are saved to `output`.

    Columns in `unscaled_cols` and binary (0/1) columns are not scaled.
    """
    candidate_cols = [
        name
        for name in full_df.columns
        if name not in {ROW_ID, "split", *unscaled_cols}
    ]
    numeric_df = nullify_non_finite(full_df, as_double=candidate_cols)
    binary_cols, scaler = run_concurrently(
        output.spark,
        [
            lambda: encoding.binary_columns(numeric_df, candidate_cols),
            lambda: MinMaxScaler.fit(
                numeric_df.where(F.col("split") == TRAIN), candidate_cols
            ),
        ],
    )
    scaler = MinMaxScaler(
        {
            name: limits
            for name, limits in scaler.ranges.items()
            if name not in binary_cols
        }
    )
    output.report("binary_columns", {"left_unscaled": binary_cols})
    output.report("ranges", asdict(scaler))
    return {
        split: scaler.transform(numeric_df).where(F.col("split") == split).drop("split")
        for split in (TRAIN, TEST)
    }


def fit_origin_encoder(df: DataFrame) -> MultiLabelEncoder:
    """Fit an encoder for `countries` found in more than 2% of rows. 'Other' is always pooled with the rare labels."""
    return MultiLabelEncoder.fit(df, "countries", pooled=[OTHER])


def _fill_defaults(typed_df: DataFrame) -> DataFrame:
    return fill_zeros(typed_df).fillna(
        UNKNOWN, get_existing_columns(typed_df, ["origin"])
    )


def _build_origin_step(
    products: DataFrame, aliases: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds `countries` and rewrites `origin` from it, or a no-op if `origin` is absent."""
    if "origin" not in products.columns:
        return lambda df: df
    labeller = build_origin_labeller(products, aliases)
    return (
        lambda df: labeller(df)
        .withColumn("origin", format_countries(F.col("countries")))
        .drop("unmatched")
    )


def _count_missing_by_column(df: DataFrame) -> dict[str, int]:
    return dict(column_counts(df).select("column_name", "missing").collect())


def _build_imputation_report(before: dict[str, int], after: dict[str, int]) -> dict:
    """Derive per-step imputation counts from the `before` and `after` counts, as the steps fill disjoint columns."""
    filled = {}
    remaining = sum(before.values())
    remaining_by_step = {}
    for step, columns in IMPUTATION_STEPS.items():
        filled[step] = {
            name: before[name] - after[name] for name in columns if name in before
        }
        remaining = remaining_by_step[step] = remaining - sum(filled[step].values())
    return {
        "missing_cells": sum(before.values()),
        "filled": filled,
        "missing_cells_after": remaining_by_step,
    }
