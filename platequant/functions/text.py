"""Functions for parsing spreadsheet cells and formatting CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platequant.functions.columns import Expression, as_column
from platequant.functions.ratios import finite
from platequant.functions.rounding import truncate_copies

# Decimal or scientific notation, optionally padded. Spark's cast alone also accepts "1d", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(text: Expression) -> Column:
    """Parse a cell as a finite double, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_count(text: Expression) -> Column:
    """Parse a cell such as ``15000`` or ``15000.0`` as an integer, returning null if it is invalid."""
    number = parse_number(text)
    return F.coalesce(
        as_column(text).try_cast("bigint"),
        F.when(number == F.rint(number), truncate_copies(number)),
    )


def plain_cell(value: Expression) -> Column:
    """Cast an integer or label to a string. Null becomes an empty string."""
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def number_cell(number: Expression) -> Column:
    """Format a double as a string that round-trips to the same value. Null becomes an empty string.

    Spark would print a ratio rounded to four places as ``2.0E-4``, so magnitudes from 1e-4 to 1e-3 use fixed-point notation.
    """
    number = as_column(number)
    fixed_point = F.regexp_replace(
        number.cast("string"), r"(\d)\.(\d*?)0*E-4$", "0.000$1$2"
    )
    return F.when(F.abs(number).between(1e-4, 1e-3), fixed_point).otherwise(
        plain_cell(number)
    )


def text_cell(text: Expression) -> Column:
    """Format text as a CSV field: empty for null, and quoted if it contains a comma, a quote or a line break."""
    text = as_column(text)
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(plain_cell(text))


def format_footer_line(prefix: str, number: Expression) -> Column:
    """Return the prefix followed by the formatted number, or just the prefix if the number is null."""
    return F.concat(F.lit(prefix), number_cell(number))
