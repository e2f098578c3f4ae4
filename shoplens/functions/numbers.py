"""Numeric parsing and simple transforms for measure columns. Nulls propagate unless noted otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's own cast is more lenient: it accepts '45000d', '0x1p3', 'nan' and 'inf'.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null, so they don't propagate into aggregates."""
    # x - x is NaN only for non-finite x. Unlike a conditional, this lets Spark evaluate an expensive x once.
    return F.nanvl(number + (number - number), F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces. Return null if invalid."""
    return finite(
        F.when(text.rlike(rf"^ *+{DECIMAL_PATTERN} *+\z"), text.try_cast("double"))
    )


def parse_id(text: Column) -> Column:
    """Parse an integer such as '12' or '12.0' with full 64-bit precision. Return null if invalid."""
    number = text.try_cast("decimal(38, 19)")
    return F.when(
        text.rlike(rf"^ *+{DECIMAL_PATTERN} *+\z") & (number % 1 == 0),
        number.try_cast("bigint"),
    )


def parse_percent(text: Column) -> Column:
    """Parse a string such as ' 7 %', ignoring percent signs and surrounding whitespace. Does not divide by 100."""
    matches = F.regexp_extract_all(
        F.replace(text, F.lit("%")), F.lit(rf"(?U)^\s*+({DECIMAL_PATTERN})\s*+\z")
    )
    return finite(F.get(matches, 0).try_cast("double"))


def clip_lower(number: Column, lower_bound: float) -> Column:
    """Clip `number` to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    return F.when(number < lower_bound, lower_bound).otherwise(number)


def log_scale(number: Column) -> Column:
    """Return ln(1 + max(0, x)), the transform used to report and model long-tailed measures."""
    return F.log1p(clip_lower(number, 0.0))


def is_positive(number: Column) -> Column:
    """Return whether `number` is greater than zero, or false if it is null."""
    return F.coalesce(number > 0, F.lit(False))


def linspace_point(index: Column, low: Column, high: Column, num_points: int) -> Column:
    """Return the value at `index` among `num_points` evenly spaced values from `low` to `high`, inclusive."""
    return F.when(index == num_points - 1, high).otherwise(
        low + index * ((high - low) / (num_points - 1))
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided Student's t-test p-value for a correlation `r` over `n` pairs.

    With t = r sqrt((n - 2) / (1 - r²)), this is the regularized incomplete beta function at 1 - r².
    It is evaluated with Commons Math, which ships with Spark.
    """
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (n - 2) / 2,
        F.lit(0.5),
    )
    return F.when(
        r.isNotNull() & (n > 2),
        F.when(F.abs(r) >= 1, 0.0).otherwise(beta.cast("double")),
    )
