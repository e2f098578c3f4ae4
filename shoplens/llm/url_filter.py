"""Allow or block URLs using host and path rules, for rule lists of any size.

To avoid a cross join, each URL is expanded into the few host suffixes and path prefixes that could match a rule.
These candidates are joined to the rules on the first four bytes of their SHA-256 digest. The hash prefixes remain
small enough to broadcast even when the rules table is far too large, and only prefix matches are joined on the full
digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import collect_bounded, materialize
from shoplens.llm.frames import (
    attach,
    materialize_and_broadcast_if_small,
    get_unique_column_name,
    sanitize_text,
)

ALLOW, BLOCK = "allow", "block"
MAX_PATH_LENGTHS = 100_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    output_col: str = "url_filter",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add a struct column with each URL's `host`, `path`, matching `rule` and `verdict`.

    The host follows the first `://` and is ASCII-lowercased. The path excludes any query or fragment. Both are
    empty if the URL is null or has no `://`.

    `rules` has the columns `host`, `path` and `verdict` (allow or block). A rule matches its host and all subdomains
    when its path is a prefix of the URL's path; a null path is treated as empty. The longest rule takes precedence,
    with ties broken by the longer host, then block over allow. Rules with no host or an unknown verdict are ignored.
    If no rule matches, `rule` is null and the verdict is `default`.
    """
    url = sanitize_text(url_col)
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host")
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path")
    hashed_rules_df = materialize(
        _with_hash_prefix(_deduplicate_rules(rules), prefix_bytes)
    )

    candidates_df = _with_hash_prefix(
        _expand_url_candidates(
            pages.select(F.struct(host, path).alias("url")), hashed_rules_df
        ),
        prefix_bytes,
    )
    prefix_matches_df = candidates_df.select("url", "prefix", "digest").join(
        materialize_and_broadcast_if_small(hashed_rules_df.select("prefix")),
        "prefix",
        "semi",
    )
    matches_df = prefix_matches_df.join(
        materialize_and_broadcast_if_small(hashed_rules_df), ["prefix", "digest"]
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.length("host"), rule.alias("rule"), "verdict"
    )

    best_match_col = get_unique_column_name(pages, "_winner")
    joined_df = attach(
        pages,
        F.struct(host, path),
        matches_df.groupBy("url").agg(F.max(precedence)),
        best_match_col,
    )
    verdict = F.coalesce(F.col(best_match_col)["verdict"], F.lit(default)).alias(
        "verdict"
    )
    return joined_df.withColumn(
        output_col,
        F.struct(host, path, F.col(best_match_col)["rule"].alias("rule"), verdict),
    ).drop(best_match_col)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_df = rules.where((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    grouped = valid_df.groupBy(
        _lower_ascii(F.col("host")).alias("host"), sanitize_text("path").alias("path")
    )
    return grouped.agg(
        F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    # A host cannot contain "?", so it is a safe delimiter between host and path.
    hashed_df = df.withColumn(
        "digest", F.unhex(F.sha2(F.concat_ws("?", "host", "path"), 256))
    )
    return hashed_df.withColumn(
        "prefix",
        F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, -10).cast("long"),
    )


def _expand_url_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each `url` into every combination of `host` suffix and `path` prefix that could match a rule.

    Host suffixes are limited to the maximum number of labels in any rule host. Path prefixes are limited to the
    lengths of rule paths, and must end in a slash if all rule paths of that length do.
    """
    length_stats_df = rules.groupBy(F.length("path").alias("length")).agg(
        F.bool_and(F.col("path").endswith("/")).alias("at_slash"),
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
    )
    length_stats = collect_bounded(
        length_stats_df, MAX_PATH_LENGTHS, "lengths of rule paths"
    ).to_pylist()
    max_labels = max((row["labels"] for row in length_stats), default=1)

    def get_path_lengths(at_slash: bool) -> Column:
        return F.lit(
            [row["length"] for row in length_stats if row["at_slash"] == at_slash]
        ).cast("array<int>")

    path = F.col("url.path")
    suffixes = F.array(
        *(
            F.substring_index("url.host", ".", -count)
            for count in range(1, max_labels + 1)
        )
    )
    prefix_lengths = F.concat(
        F.filter(
            get_path_lengths(at_slash=True),
            lambda length: F.substring(path, length, 1) == "/",
        ),
        F.filter(
            get_path_lengths(at_slash=False), lambda length: length <= F.length(path)
        ),
    )
    prefixes = F.transform(prefix_lengths, lambda length: F.left(path, length))
    return urls.withColumn("path", F.explode(prefixes)).withColumn(
        "host", F.explode(F.array_distinct(suffixes))
    )
