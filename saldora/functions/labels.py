"""Label expressions: report defaults, taxonomy labels and counterparty names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label reports show for a booking without a group, category, context or relation.
OTHER = "Sonstiges"
#: Labels a new import stamps on each booking.
DEFAULT_CONTEXT = "Alltag"
DEFAULT_RELATION = "Familie"
#: Placeholder forecasts show for a missing relation or context (an en dash).
NO_LABEL = "–"
#: Separator of the combined taxonomy label (middle dot with a space each side).
LABEL_SEPARATOR = " · "

FACETS = ["group", "category", "context", "relation"]


def fill_report_labels(df: DataFrame) -> DataFrame:
    """Reports read NULL labels as 'Sonstiges' and NULL flags as false; '' stays."""
    fills = {c: F.coalesce(F.col(c), F.lit(OTHER)) for c in FACETS if c in df.columns}
    for flag in ("new_entry", "special"):
        if flag in df.columns:
            fills[flag] = F.coalesce(F.col(flag), F.lit(False))
    return df.withColumns(fills)


def fill_review_labels(df: DataFrame) -> DataFrame:
    """The review queue reads NULL labels as '' and NULL flags as false."""
    fills = {c: F.coalesce(F.col(c), F.lit("")) for c in FACETS if c in df.columns}
    for flag in ("new_entry", "special"):
        if flag in df.columns:
            fills[flag] = F.coalesce(F.col(flag), F.lit(False))
    return df.withColumns(fills)


def blank_to(col: str | Column, value: str) -> Column:
    """NULL or '' replaced by ``value``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == ""), F.lit(value)).otherwise(c)


def taxonomy_label(group: Column, category: Column) -> Column:
    """'group · category' when both parts are non-empty, else NULL."""
    both = group.isNotNull() & category.isNotNull() & (group != "") & (category != "")
    return F.when(both, F.concat(group, F.lit(LABEL_SEPARATOR), category))


def split_taxonomy_label(label: Column) -> tuple[Column, Column]:
    """Inverse of :func:`taxonomy_label`: split at the first separator."""
    parts = F.split(label, LABEL_SEPARATOR.replace(".", "\\."), 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_counterparty(name: Column) -> tuple[Column, Column]:
    """Lowercased payee and location of a raw 'Name/Place' counterparty.

    The name is lowercased and split at its first '/'; the location is NULL
    when there is no '/'. No trimming or Unicode normalisation happens.
    """
    parts = F.split(F.lower(name), "/", 2)
    return F.get(parts, 0), F.get(parts, 1)
