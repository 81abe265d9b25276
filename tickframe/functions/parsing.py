"""Column expressions that turn landed quote text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE = " \t\n\r\f\u000b"

# A valid price text: optional sign, ASCII digits with at most one decimal
# point, optional exponent.
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A valid date text: four-digit year, one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Decimal type of a single price: 20 integer and 18 fractional digits.
PRICE_DECIMAL = "decimal(38,18)"

# Prices from LARGE on add their whole units to a sum of their own, so that no
# sum outgrows a decimal. From HUGE on they are added as doubles.
LARGE, HUGE = 10**9, 10**27

# Decimal type of the rounded daily means (10 places); differences stay exact.
MEAN_DECIMAL = "decimal(37,10)"

MEAN_SCALE = 10

_LARGEST_DOUBLE = 1.7976931348623157e308


def ascii_trim(col: Column | str) -> Column:
    """Trim ASCII white space from both ends of a string column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(ASCII_SPACE))


def price_status(col: Column | str) -> Column:
    """Classify a price text as 'valid', 'missing' or 'invalid'.

    Missing means null, blank or NaN in any case; invalid is every other text
    that is not a plain decimal number with an optional exponent.
    """
    t = ascii_trim(col)
    return (
        F.when(t.isNull() | (t == "") | (F.lower(t) == "nan"), F.lit("missing"))
        .when(t.rlike(PRICE_PATTERN), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def exact_parts(price: Column, wide: Column, double: Column) -> dict[str, Column]:
    """Summands of a price: `part` (exact, small), `whole` (exact, large) and `huge` (double).

    `price` is the price as PRICE_DECIMAL, null if it does not fit; `wide` the
    same with 28 integer digits and fewer decimals. A missing price gives
    three nulls. `wide` and `double` are only worked out for large prices.
    """
    small = F.coalesce(F.abs(price) < LARGE, F.lit(False))
    fits = F.abs(wide) < F.lit(str(HUGE)).cast("decimal(38,0)")
    capped = F.greatest(F.least(double, F.lit(_LARGEST_DOUBLE)), F.lit(-_LARGEST_DOUBLE))
    return {
        "part": F.when(small, price).otherwise(F.pmod(price, F.lit(1).cast("decimal(1,0)"))).cast("decimal(27,18)"),
        "whole": F.when(small, None).when(fits, F.floor(F.coalesce(price.cast("decimal(38,10)"), wide))).cast("decimal(28,0)"),
        "huge": F.when(small | double.isNull() | F.coalesce(fits, F.lit(False)), None).otherwise(capped).cast("double"),
    }


def valid_price_text(col: Column | str) -> Column:
    """The trimmed text of a valid price, null for any other text."""
    t = ascii_trim(col)
    return F.when(t.rlike(PRICE_PATTERN), t)


def parse_price_double(col: Column | str) -> Column:
    """Nearest double of a valid price text, null otherwise."""
    t = ascii_trim(col)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast("double"))


def parse_quote_date(col: Column | str) -> Column:
    """Calendar day of a `YYYY-M-D` text, null when the text is not a real day."""
    t = ascii_trim(col)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def normalise_symbol(col: Column | str) -> Column:
    """Ticker symbol: trimmed and upper-cased, null when null or blank."""
    t = F.upper(ascii_trim(col))
    return F.when(t != "", t)


def nan_to_null(col: Column | str) -> Column:
    """Replace a floating NaN by SQL NULL so that it counts as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def rounded_mean(part: Column, whole: Column, count: Column) -> Column:
    """Exact decimal mean `(part + whole) / count`, rounded half-even to 10 places.

    `part` and `whole` are exact sums, the latter null without large prices.
    The quotient is taken to 18 places before the half-even rounding, which
    decides every exact tie correctly. Null when `count` is zero.
    """
    n = count.cast("decimal(20,0)")
    units = F.floor(whole / n).cast("decimal(27,0)")
    rest = (whole - units * n).cast("decimal(19,0)") + F.coalesce(part, F.lit(0).cast("decimal(36,18)")).cast("decimal(36,18)")
    large = units + F.bround(rest / n, MEAN_SCALE).cast("decimal(36,10)")
    return F.when(count > 0, F.when(whole.isNull(), F.bround(part / n, MEAN_SCALE).cast(MEAN_DECIMAL)).otherwise(large.cast(MEAN_DECIMAL)))
