"""Sale-date text parsing.

Sale dates arrive as text in three spellings: ``YYYY-MM-DD``, ``YYYY-MM-DD 00:00:00`` and
``YYYY/MM/DD``.  Anything else, including impossible calendar dates, is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted spellings of a sale date.
SALE_DATE_PATTERN = r"^(\d{4})[-/](\d{2})[-/](\d{2})( 00:00:00)?$"
DASHED = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"
SLASHED = r"^\d{4}/\d{2}/\d{2}$"


def parse_sale_date(col: str | Column) -> Column:
    """The calendar date a sale-date text spells, or NULL when it spells none.

    Accepts date and timestamp columns unchanged (cast to date), so already-typed sources
    go through the same code.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    well_formed = text.rlike(DASHED) | text.rlike(SLASHED)
    digits = F.regexp_replace(F.substring(text, 1, 10), "/", "-")
    parsed = F.try_to_timestamp(digits, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(well_formed, parsed)


def is_unreadable_date(col: str | Column) -> Column:
    """True when the text is present but spells no valid date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_sale_date(c).isNull()
