"""Incremental secret scanning backed by a content-addressed cache.

A *blob* is a distinct text, keyed by its SHA-256 however many paths and historical versions contain it. The cache
records which rule versions each blob has been scanned with, and the match offsets. It never stores the secrets.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import create_local_df
from shoplens.llm.frames import (
    attach,
    apply_text_udf,
    get_unique_column_name,
    sanitize_text,
)
from shoplens.llm.spans import find_matches, redact_spans
from shoplens.operators.joins import Dimension
from shoplens.sources import files
from shoplens.sources.outputs import OutputFolder

_FINDINGS_SCHEMA = "array<struct<rule: long, start: long, end: long>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"rule": pa.int64(), "start": pa.int64(), "end": pa.int64()})
)
_ENTRY_SCHEMA = f"blob binary, rules array<long>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A `find_matches` pattern, with length and entropy thresholds for its last group (or else the whole match)."""

    kind: str
    pattern: str
    min_length: int = 0
    min_bits_per_character: float = 0.0
    opening_run: str = ""

    @property
    def version(self) -> int:
        """A hash of the full rule definition, so that any change to the rule triggers a rescan of every blob."""
        return int.from_bytes(
            sha256(repr(astuple(self)).encode()).digest()[:8], "big", signed=True
        )

    def accepts(self, match: re.Match) -> bool:
        """Return whether the matched value meets the minimum length and Shannon entropy."""
        value = match[match.lastindex or 0]
        entropy = sum(
            count / len(value) * log2(len(value) / count)
            for count in Counter(value).values()
        )
        return len(value) >= self.min_length and entropy >= self.min_bits_per_character


# Generic credential patterns, followed by the published token formats of common services.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*(?:Proc-Type|DEK-Info):.*)*[A-Za-z0-9+/=\r\n]*"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 6, 2.0),
    SecretRule("bearer", r"\bBearer +([A-Za-z0-9._~+/=-]+)", 20, 3.5),
    SecretRule("jwt", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", opening_run=r"[\w-]"),
    SecretRule(
        "github", r"\b(?:gh[oprsu]|github_pat)_(\w{30,})", min_bits_per_character=3.0
    ),
    SecretRule(
        "slack", r"\bxox[abprs]-([A-Za-z0-9-]{20,})", min_bits_per_character=3.0
    ),
)


@dataclass(frozen=True)
class SecretScanCache:
    """A directory of results with one table per scan. Incomplete scans are ignored, so their blobs are rescanned."""

    folder: OutputFolder
    rules: Sequence[SecretRule]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[SecretRule] = RULES,
    ) -> SecretScanCache:
        """Open the cache at `path`, which need not exist yet. Defaults to a new one in the cluster's shared folder."""
        return cls(OutputFolder.open(spark, path), tuple(dict.fromkeys(rules)))

    def entries(self) -> DataFrame:
        """Return one row per completed scan and `blob`, with the rule versions applied (`rules`) and `findings`."""
        spark = self.folder.spark
        scan_paths = self._finished_scans()
        return (
            spark.read.schema(_ENTRY_SCHEMA).parquet(*scan_paths)
            if scan_paths
            else create_local_df(spark, [], _ENTRY_SCHEMA)
        )

    def update(self, versions: DataFrame, text_col: str = "text") -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the cache, and return the newly written entries."""
        texts = versions.select(
            _content_hash(text_col).alias("blob"), sanitize_text(text_col).alias("text")
        )
        findings = apply_text_udf(
            partial(_apply_rules, self.rules), _FINDINGS_SCHEMA, "text", F.col("rules")
        )
        scanned_df = self._unseen(texts).select(
            "blob", "rules", findings.alias("findings")
        )
        return self.folder.write(f"scan-{uuid.uuid4().hex}", scanned_df)

    def scan(
        self, versions: DataFrame, text_col: str = "text", output: str = "secrets"
    ) -> DataFrame:
        """Update the cache and add an array column of secret spans (`kind`, `start`, `end`) to every row.

        Rows may come from any path or version; only the text is read. Spans are ordered by start offset, then by
        rule order. Each kind uses leftmost non-overlapping matches, excluding those the rule rejects. Findings from
        stale rule versions are omitted. Null or empty text yields an empty array.
        """
        self.update(versions, text_col)
        findings_df = self.entries().select("blob", F.inline("findings"))
        active_findings_df = findings_df.withColumn(
            "place", F.array_position(self._versions(), F.col("rule"))
        ).where("place > 0")
        kinds = F.lit([rule.kind for rule in self.rules]).cast("array<string>")
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "place", "end"))),
            lambda span: F.struct(
                kinds[span["place"] - 1].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        cached_spans_col = get_unique_column_name(versions, "_known_spans")
        joined_df = attach(
            versions,
            _content_hash(text_col),
            active_findings_df.groupBy("blob").agg(spans),
            cached_spans_col,
        )
        return joined_df.withColumn(
            output, F.coalesce(cached_spans_col, F.array())
        ).drop(cached_spans_col)

    def redact(self, versions: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace each secret in `text_col` with a placeholder. All rows are kept and null text stays null."""
        spans_col = get_unique_column_name(versions, "secrets")
        return (
            self.scan(versions, text_col, spans_col)
            .withColumn(text_col, redact_spans(text_col, F.col(spans_col)))
            .drop(spans_col)
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules]).cast("array<long>")

    def _finished_scans(self) -> list[str]:
        names = files.list_names(self.folder.spark, self.folder.root)
        return [
            self.folder.path(name)
            for name in names
            if name.startswith("scan-") and self.folder.is_complete(name)
        ]

    def _unseen(self, texts: DataFrame) -> DataFrame:
        """Return one row per blob with `rules` still to apply. Blobs are deduplicated before the shuffle."""
        if not self._finished_scans():
            return texts.dropDuplicates(["blob"]).withColumn("rules", self._versions())
        applied_rules_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("applied"))
        )
        missing_rules = F.array_except(
            self._versions(), F.coalesce("applied", F.array())
        ).alias("rules")
        missing_rules_df = (
            texts.select("blob")
            .distinct()
            .join(applied_rules_df, "blob", "left")
            .select("blob", missing_rules)
        )
        pending = Dimension.of(missing_rules_df.where(F.size("rules") > 0), ["blob"])
        if pending.is_small:
            return texts.join(F.broadcast(pending.rows), "blob").dropDuplicates(
                ["blob"]
            )
        return texts.dropDuplicates(["blob"]).join(pending.rows, "blob")


def _apply_rules(
    rules: Sequence[SecretRule], texts: pa.Array, versions: pa.Array
) -> pa.Array:
    """Return the findings for each text, applying only the rule versions listed for that row in `versions`."""
    versions_by_row = versions.to_pylist()
    findings_by_row: list[list[tuple]] = [[] for _ in versions_by_row]
    for rule in rules:
        version = rule.version
        rows = [
            row
            for row, row_versions in enumerate(versions_by_row)
            if version in row_versions
        ]
        for subset_index, match in find_matches(
            texts.take(pa.array(rows, pa.int32())), rule.pattern, rule.opening_run
        ):
            if rule.accepts(match):
                findings_by_row[rows[subset_index]].append((version, *match.span()))
    return pa.array(findings_by_row, _FINDINGS_ARROW_TYPE)


def _content_hash(text_col: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text_col), 256))
