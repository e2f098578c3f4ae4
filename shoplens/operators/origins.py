"""Normalise seller-entered origins, which may list several countries in any spelling, to standard country names.

`countries` holds an origin's sorted, distinct labels. A token missing from the alias table (spelling, country)
maps to 'Other' and is counted in `unmatched`. An origin with no tokens also maps to 'Other'.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.literals import typed_literal
from shoplens.functions.text import normalize_text, split_list
from shoplens.operators.joins import Dimension

OTHER = "Other"
# Hyphens are not separators because they occur inside country names.
SEPARATORS = "/,;|"
# Common alternative separator sets, used to measure how the choice of separators affects the counts.
SEPARATORS_BY_USE = {"cleaning": SEPARATORS, "analysis": "/,;", "encoding": "/,-"}
# Spark map lookups are linear scans, so a larger alias table is better handled with a join.
MAX_INLINED_ALIASES = 2_000


def label_origins(origins_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Add `countries` and `unmatched` to a table with one row per `origin`."""
    tokens_df = _explode_origin_tokens(origins_df).join(aliases_df, "spelling", "left")
    return tokens_df.groupBy(*origins_df.columns).agg(
        F.sort_array(F.collect_set(F.coalesce("country", F.lit(OTHER)))).alias(
            "countries"
        ),
        (F.count("spelling") - F.count("country")).cast("int").alias("unmatched"),
    )


def build_origin_labeller(
    df: DataFrame, aliases_df: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds `countries` and `unmatched` to rows whose origins occur in `df`.

    Sellers reuse the same origins, so each distinct origin is labelled once and the labels are broadcast. If they
    are too large to broadcast, labelling every row with an inline alias map is still cheaper than a shuffle.
    """
    labels_dim = Dimension.of(
        label_origins(df.select("origin").distinct(), aliases_df), ["origin"]
    )
    if labels_dim.is_small:
        return labels_dim.attach
    alias_rows = aliases_df.select("spelling", "country").take(MAX_INLINED_ALIASES + 1)
    if len(alias_rows) <= MAX_INLINED_ALIASES:
        return partial(_label_with_alias_map, dict(alias_rows))
    return partial(labels_dim.attach, demand=df)


def with_countries(df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Add `countries` and `unmatched` columns derived from each row's origin."""
    return df.transform(build_origin_labeller(df, aliases_df))


def format_countries(countries: Column) -> Column:
    """Format the country labels as the canonical comma-separated origin string."""
    return F.array_join(countries, ", ")


def find_unknown_spellings(df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return the origin tokens missing from `aliases_df`, with their occurrence counts as `mentions`."""
    tokens_df = _explode_origin_tokens(df.groupBy("origin").count()).dropna(
        subset="spelling"
    )
    return (
        tokens_df.groupBy("spelling")
        .agg(F.sum("count").alias("mentions"))
        .join(aliases_df, "spelling", "left_anti")
    )


def compare_separator_counts(df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Count rows per country under each separator set in `SEPARATORS_BY_USE`.

    `disputed` counts the rows that map to the country under some separator sets but not all.
    """
    origins_df = (
        df.groupBy("origin").count().withColumn("text", normalize_text(F.col("origin")))
    )
    splits = F.array(
        *(
            split_list(F.col("text"), separators)
            for separators in SEPARATORS_BY_USE.values()
        )
    )
    splits_df = origins_df.select(
        "origin", "count", F.posexplode(splits).alias("way", "pieces")
    )
    tokens_df = splits_df.withColumn("spelling", F.explode_outer("pieces")).join(
        aliases_df, "spelling", "left"
    )
    labelled_df = tokens_df.fillna(OTHER, "country")
    origin_countries_df = labelled_df.groupBy("origin", "count", "country").agg(
        F.collect_set("way").alias("ways")
    )
    conditions = {
        f"by_{use}": F.array_contains("ways", i)
        for i, use in enumerate(SEPARATORS_BY_USE)
    }
    conditions["disputed"] = F.size("ways") < len(SEPARATORS_BY_USE)
    totals = [
        F.sum(F.col("count") * condition.cast("int")).alias(name)
        for name, condition in conditions.items()
    ]
    return origin_countries_df.groupBy("country").agg(*totals)


def _split_origin() -> Column:
    return split_list(normalize_text(F.col("origin")), SEPARATORS)


def _explode_origin_tokens(origins_df: DataFrame) -> DataFrame:
    """Explode each origin into normalised, non-empty tokens as `spelling`, which is null if there are no tokens."""
    return (
        origins_df.withColumn("pieces", _split_origin())
        .withColumn("spelling", F.explode_outer("pieces"))
        .drop("pieces")
    )


def _label_with_alias_map(known: dict[str, str], df: DataFrame) -> DataFrame:
    lookups = F.transform(
        _split_origin(),
        lambda token: F.try_element_at(
            typed_literal(known, "map<string, string>"), token
        ),
    )
    matched_countries = F.array_compact("_matches")
    unmatched_count = F.size("_matches") - F.size(matched_countries)
    labels = F.when(
        (unmatched_count > 0) | (F.size("_matches") == 0),
        F.array_append(matched_countries, OTHER),
    ).otherwise(matched_countries)
    output_cols = {
        "countries": F.sort_array(F.array_distinct(labels)),
        "unmatched": unmatched_count,
    }
    return df.withColumn("_matches", lookups).withColumns(output_cols).drop("_matches")
