"""Analysis job: answer all seven business questions from one cleaned table and summarise the key findings."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.columns import CATEGORY, ROW_ID, SHOP_METRICS, TARGET
from shoplens.execution import create_local_df, materialize, repartition_if_needed
from shoplens.operators.coercion import cast_product_columns
from shoplens.plans.questions import origins, prices, stores, titles, visuals
from shoplens.plans.questions.table import build_analysis_table
from shoplens.sources.outputs import OutputFolder

SOURCE_COLUMNS = (
    ROW_ID,
    "product_name",
    CATEGORY,
    "origin",
    "rating_average",
    "image_count",
    "video_count",
    "is_official",
    *prices.VARIABLES,
    *SHOP_METRICS,
)
# Builders for the result tables that depend only on the cleaned table.
RESULT_BUILDERS = {
    "visuals_sales_correlation": visuals.correlations,
    "visuals_sales_scatter_grid": visuals.sales_cells,
    "sales_by_visual_bins": visuals.sales_by_bins,
    "sales_violin_by_video": visuals.sales_violins,
    "image_trend_by_video": visuals.image_trends,
    "video_effect_by_category": visuals.video_effect,
    "price_discount_summary": prices.summary,
    "price_discount_spearman": prices.rank_correlations,
    "price_sales_scatter_grid": prices.price_cells,
    "discount_effect_by_category": prices.discount_effect,
    "spearman_tests_by_category": prices.significance_tests,
    "keyword_rating_impact": titles.keyword_impact,
    "follower_sales_trend": stores.follower_trend,
    "follower_trend_bootstrap_band": stores.follower_bootstrap,
    "sales_by_follower_decade": stores.sales_by_followers,
    "rating_by_title_length": titles.rating_by_length,
    "title_length_optimum": titles.length_optimum,
    "sales_by_title_length": titles.sales_by_length,
}


def run_analysis(
    raw_df: DataFrame, aliases: DataFrame, category_groups: DataFrame, out: OutputFolder
) -> DataFrame:
    """Write the cleaned table and all result tables, overwriting previous output, and return the key findings."""
    table = out.write(
        "analysis_table",
        build_analysis_table(
            cast_product_columns(
                repartition_if_needed(raw_df.selectExpr(*SOURCE_COLUMNS))
            )
        ),
    )
    builders = {
        name: partial(builder, table) for name, builder in RESULT_BUILDERS.items()
    }
    builders["origin_rankings"] = partial(origins.rankings, table, aliases)
    builders["price_sensitivity_by_category"] = partial(price_sensitivity, table, out)
    builders["official_store_effect"] = partial(
        official_effect, table, category_groups, out
    )
    return out.write("headlines", summarize_key_findings(out.write_all(builders)))


def price_sensitivity(table: DataFrame, out: OutputFolder) -> DataFrame:
    """Rank categories by price sensitivity (question 3) and report how many are highly sensitive."""
    sensitivity = materialize(prices.price_sensitivity(table))
    out.report("price_sensitive_categories", prices.strength_counts(sensitivity))
    return sensitivity


def official_effect(
    table: DataFrame, category_groups: DataFrame, out: OutputFolder
) -> DataFrame:
    """Compute the official store effect (question 4) and write out the root categories excluded for having no group."""
    root_groups = materialize(stores.groups_of_roots(table, category_groups))
    out.write(
        "roots_without_group",
        root_groups.where("category_group IS NULL").select(CATEGORY),
    )
    return stores.official_effect(table, root_groups)


def summarize_key_findings(results: dict[str, DataFrame]) -> DataFrame:
    """Return the top-scoring `subject` and its `value` per question, breaking ties by subject in code-point order."""
    median_diff = F.expr(
        "max(if(is_official = 1, median_sold, NULL)) - max(if(is_official = 0, median_sold, NULL))"
    )
    median_diff_df = (
        results["official_store_effect"]
        .groupBy("category_group")
        .agg(median_diff.alias("advantage"))
    )
    # One (DataFrame, subject, value, ranking score) tuple per question.
    ranking_specs = [
        (results["origin_rankings"], "country", "products", "products"),
        (
            results["visuals_sales_correlation"].where(F.col("y_name") == TARGET),
            "x_name",
            "r",
            "abs(r)",
        ),
        (results["price_sensitivity_by_category"], CATEGORY, "rho", "abs(rho)"),
        (median_diff_df, "category_group", "advantage", "advantage"),
        (results["keyword_rating_impact"], "keyword", "impact", "impact"),
        (results["follower_sales_trend"], "'slope'", "slope", "slope"),
        (results["title_length_optimum"], "'vertex'", "vertex", "vertex"),
    ]
    candidate_dfs = [
        df.dropna(subset=value).selectExpr(
            f"{question_id}", subject, f"double({value})", f"round(double({score}), 12)"
        )
        for question_id, (df, subject, value, score) in enumerate(ranking_specs, 1)
    ]
    fixed_subjects = {6: "slope", 7: "vertex"}
    fallback_df = create_local_df(
        median_diff_df.sparkSession,
        [
            (question_id, fixed_subjects.get(question_id), None, -math.inf)
            for question_id in range(1, len(ranking_specs) + 1)
        ],
        "question int, subject string, value double, score double",
    )
    top_candidate = F.expr(
        "min_by(struct(subject, value), struct(-score, subject)) AS winner"
    )
    findings_df = (
        reduce(DataFrame.union, candidate_dfs, fallback_df)
        .groupBy("question")
        .agg(top_candidate)
    )
    return findings_df.select("question", "winner.*")
