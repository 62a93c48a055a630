"""Text validation and tokenising for CSV export lines and stream lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a
# point then digits), optional exponent.  NaN and infinity spellings fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# One CSV field at a time, matched against the line with a comma put in
# front: a separating comma, then plain and quoted runs (commas inside quotes
# stay in the field) up to the next comma.  Every match consumes its comma, so empty fields, leading ones included, are never skipped.
CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|")*+)'


def is_decimal(token: Column) -> Column:
    """True when the token is a decimal number; false for null."""
    return F.coalesce(token.rlike(DECIMAL_PATTERN), F.lit(False))


def csv_fields(line: Column) -> Column:
    """Split a CSV line at commas outside double quotes.

    Each field loses its quotes and its outer spaces.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.trim(F.translate(f, '"', "")))


def space_tokens(line: Column, strip: bool = False) -> Column:
    """Split on single spaces; two spaces in a row give an empty token.

    ``strip`` removes leading and trailing white space (tabs included)
    first, as the vector layout does.
    """
    text = F.regexp_replace(line, r"^\s+|\s+$", "") if strip else line
    return F.split(text, " ", -1)
