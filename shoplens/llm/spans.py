"""Find, format and redact text spans. Offsets are in code points, and end offsets are exclusive."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.frames import quoted_col, apply_text_udf


def find_matches(
    texts: pa.Array, pattern: str, leading_char_class: str = ""
) -> Iterator[tuple[int, re.Match]]:
    """Yield the row index and match for the leftmost non-overlapping matches in each text.

    Texts are prefiltered with RE2, so `pattern` must be valid in both RE2 and Python's `re`. If the pattern starts
    with a repeated character class, pass that class as `leading_char_class`: a match that fails at the start of a
    run of those characters fails throughout the run, and skipping the run keeps the search linear.
    """
    regex = re.compile(pattern, re.ASCII)
    run_start_regex = (
        re.compile(f"(?<!{leading_char_class}){pattern}", re.ASCII)
        if leading_char_class
        else regex
    )
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        text, position = texts[row].as_py(), 0
        while match := regex.match(text, position) or run_start_regex.search(
            text, position
        ):
            if match.end() == match.start():
                raise ValueError(f"The pattern {pattern} matches the empty text.")
            yield row, match
            position = match.end()


def format_spans(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in `kinds`, preserving span order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def redact_spans(
    text_col: str, spans: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each span with `placeholder`, merging overlapping spans. Text without spans is unchanged."""

    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, position = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in text_spans):
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join(parts) + text[position:]

    def redact_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        rows = zip(texts, batch_spans.to_pylist(), strict=True)
        return pa.array(
            [
                redact_text(text.as_py(), text_spans) if text_spans else None
                for text, text_spans in rows
            ],
            pa.string(),
        )

    return F.coalesce(
        apply_text_udf(redact_batch, "string", text_col, spans), quoted_col(text_col)
    )
