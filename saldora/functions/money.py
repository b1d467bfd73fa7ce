"""Money expressions: parsing bank amount text and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldora.sources.schemas import MONEY

#: Wide decimal used while parsing, so long fractions round only once, to cents.
_WIDE = "decimal(38,10)"


def to_money(text: Column) -> Column:
    """Decimal text to money (half-up to cents); unparsable text is NULL."""
    return text.try_cast(_WIDE).cast(MONEY)


def feed_amount(text: Column) -> Column:
    """Money from bank-feed amount text such as '-12.50 EUR' or '<-12.50 EUR>'.

    The first maximal run of '-', digits and '.' is read as a decimal with two
    places; no run, or a run that is not a number (such as '-'), gives NULL.
    """
    run = F.regexp_extract(text, r"[-0-9.]+", 0)
    return F.when(run == "", F.lit(None).cast(MONEY)).otherwise(to_money(run))


def german_number(text: Column) -> Column:
    """Money from German number text '1.234,56'.

    Trimmed; '' or '-' is NULL; '.' is deleted and ',' becomes '.';
    unparsable text is NULL.
    """
    t = F.trim(text)
    cleaned = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.isNull() | (t == "") | (t == "-"), F.lit(None).cast(MONEY)).otherwise(to_money(cleaned))


def round_money(col: Column) -> Column:
    """Round half away from zero to cents and store as money."""
    return F.round(col, 2).cast(MONEY)
