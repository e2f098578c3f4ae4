"""Marketing keyword matching for product titles.

Matching is by substring on lowercased titles, with no other normalization: a keyword also matches inside
a word, and text with decomposed (NFD) accents does not match.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vietnamese marketing phrases: genuine, premium, free shipping, classy, hot, reduced, sale, gift, combo,
# warranty, imported, super cheap. This order determines the order of the keyword flags.
KEYWORDS = (
    "chính hãng",
    "cao cấp",
    "freeship",
    "xịn",
    "hot",
    "giảm",
    "sale",
    "tặng",
    "combo",
    "bảo hành",
    "nhập khẩu",
    "siêu rẻ",
)


def keyword_count(lower_title: Column, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Count non-overlapping keyword occurrences in a lowercased title, including repeats."""
    # A lookahead on the first character avoids trying every keyword at every position.
    first_chars = re.escape("".join(sorted({keyword[0] for keyword in keywords})))
    return F.regexp_count(
        lower_title,
        F.lit(f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, keywords))})"),
    )


def keyword_flags(lower_title: Column, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Return an array with one 0/1 flag per keyword, indicating whether the lowercased title contains it."""
    return F.array(
        *[F.contains(lower_title, F.lit(keyword)) for keyword in keywords]
    ).cast("array<int>")
