"""Generic column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_text_to_null(col: Column | str) -> Column:
    """The text ``null`` (a whole field) becomes SQL NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit("null"), F.lit(None).cast("string")).otherwise(c)
