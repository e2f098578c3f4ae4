"""Personal data (PII) detection using regex patterns, validators and context-based confidence scores."""

import ipaddress
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import apply_text_udf, get_unique_column_name
from shoplens.llm.spans import find_matches, redact_spans

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.2
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_CARD_CONTEXT_WORDS = (
    "amex card carte credit cvv debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax handy mobile móvil phone portable tel telefon teléfono téléphone"
)
_HOST_CONTEXT_WORDS = "address client host ip login server"
# Check letters for Spanish national ID (DNI) numbers, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


def extract_digits(value: str) -> str:
    """Remove all characters except 0-9 from `value`."""
    return re.sub("[^0-9]", "", value)


def is_card_number(value: str) -> bool:
    """Return whether `value` has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0
    )


def is_iban(value: str) -> bool:
    """Return whether an IBAN has a valid length and passes the ISO 7064 mod-97 check."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_dni(value: str) -> bool:
    """Return whether a Spanish DNI number ends in the correct mod-23 check letter."""
    return _DNI_LETTERS[int(value[:8]) % 23] == value[-1]


def is_ssn(value: str) -> bool:
    """Return whether a US Social Security number has a valid area, group and serial number."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(value: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def is_ipv6(value: str) -> bool:
    """Return whether `value` is a well-formed IPv6 address."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def is_phone_number(value: str) -> bool:
    """Return whether `value` has 9 to 15 digits."""
    return 9 <= len(extract_digits(value)) <= 15


@dataclass(frozen=True)
class Recogniser:
    """Detects one kind of PII. Matches validated by `confirm` get the base `score`; see `find_matches` for patterns."""

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str
    opening_run: str = ""

    def score_in_context(self, match: re.Match) -> float:
        """Return the base score, boosted by positive context words near the match and penalised by negative ones."""
        start, end = match.span()
        left_context = match.string[max(start - CONTEXT_CHARACTERS, 0) : start]
        context_words = set(
            re.findall(
                r"[^\W\d_]+",
                f"{left_context} {match.string[end : end + CONTEXT_CHARACTERS]}".lower(),
            )
        )
        positive_words = context_words.intersection(self.supporting_words.split())
        negative_words = context_words & NEGATIVE_CONTEXT_WORDS
        return round(
            min(
                max(
                    self.score
                    + SUPPORT * bool(positive_words)
                    - DOUBT * bool(negative_words),
                    0.0,
                ),
                1.0,
            ),
            6,
        )


# Base scores of 0.7 or more reach MIN_SCORE in any context; those below 0.5 need a positive context word.
RECOGNISERS = (
    Recogniser(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        "contact correo courriel email kontakt mail",
        opening_run="[A-Za-z0-9._%+-]",
    ),
    Recogniser(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        is_ipv4,
        0.7,
        _HOST_CONTEXT_WORDS,
        opening_run="[0-9]",
    ),
    Recogniser(
        "card", r"[0-9](?:[ -]?[0-9])+", is_card_number, 0.8, _CARD_CONTEXT_WORDS
    ),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, 0.7, _PHONE_CONTEXT_WORDS
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        is_iban,
        0.9,
        "account bank compte cuenta iban konto",
    ),
    Recogniser(
        "ipv6",
        r"\b[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,6}:[0-9A-Fa-f]{1,4}\b",
        is_ipv6,
        0.6,
        _HOST_CONTEXT_WORDS,
    ),
    Recogniser(
        "dni", r"\b[0-9]{8}-?[A-Z]\b", is_dni, 0.6, "dni documento identidad nif"
    ),
    Recogniser(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        is_ssn,
        0.5,
        "security social ssn taxpayer",
    ),
    Recogniser(
        "local_phone",
        r"(?:\(|\b)[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}\b",
        is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    output: str = "personal_data",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add an array column of PII spans (`kind`, `start`, `end`, `score`) scoring at least `min_score`. No shuffle.

    Spans are ordered by recogniser, then by start offset. Each kind uses leftmost non-overlapping matches; a match
    that fails validation is dropped and its substrings are not retried. Spans of different kinds may overlap.
    Null or empty text yields an empty array.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for recogniser in recognisers:
            for row, match in find_matches(
                texts, recogniser.pattern, recogniser.opening_run
            ):
                if (
                    recogniser.confirm(match[0])
                    and (score := recogniser.score_in_context(match)) >= min_score
                ):
                    spans_by_row[row].append((recogniser.kind, *match.span(), score))
        return pa.array(spans_by_row, _SPANS_ARROW_TYPE)

    return_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    return docs.withColumn(output, apply_text_udf(detect_spans, return_type, text_col))


def redact_personal_data(
    docs: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each PII span in `text_col` with a placeholder. All rows are kept and null text stays null."""
    spans_col = get_unique_column_name(docs, "personal_data")
    spans_df = find_personal_data(docs, text_col, spans_col, min_score=min_score)
    return spans_df.withColumn(text_col, redact_spans(text_col, F.col(spans_col))).drop(
        spans_col
    )
