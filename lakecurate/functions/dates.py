"""Column functions for the sale-date text found in raw sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecurate.functions.jsonvalues import trim_space

# Accepted sale-date forms, after trimming surrounding white space:
#   YYYY-M-D or YYYY-MM-DD, optionally followed by a space or 'T' and any text
#   (a time or a zone, ignored without shifting the date); YYYY-M (first of
#   the month); YYYY (1 January).  Everything else, day-first forms included,
#   is not a date.
SALE_DATE = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"


def parse_sale_date(text: Column) -> Column:
    """The calendar date a sale-date text denotes, or null."""
    trimmed = trim_space(text)
    # Most texts need no trimming.  The cast reads all these forms; impossible dates such as 2025-02-30 give null.
    return F.when(text.rlike(SALE_DATE), text.try_cast("date")).when(trimmed.rlike(SALE_DATE), trimmed.try_cast("date"))


def is_iso_date_text(text: Column) -> Column:
    """True for a valid calendar date written exactly YYYY-MM-DD."""
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.call_function(
        "try_to_date", text, F.lit("yyyy-MM-dd")).isNotNull()


def iso_date(text: Column) -> Column:
    """A YYYY-MM-DD text as a date, null unless it is a valid calendar date."""
    return F.when(is_iso_date_text(text), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))


def lookback_bound(mark: Column, days: int) -> Column:
    """The lower bound of an incremental extract: the mark minus ``days``."""
    return F.date_sub(mark, days)
