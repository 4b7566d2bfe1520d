"""Date handling for sales month labels and call creation dates.

Sales lines carry their month only as text such as ``Feb-2024``. Labels typed in
another language (``févr.-2024``), lower case, or null have no month: they stay
in every total but are left off month axes.

Calls carry a creation date as exported text. Only ``yyyy-MM-dd HH:mm:ss`` and
``yyyy-MM-dd`` (midnight) are read; day-first dates, empty cells, junk and
non-existent dates such as ``0000-00-00`` become null, and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order, as used in 'Mon-yyyy' labels.
ENGLISH_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

CALL_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _month_numbers() -> Column:
    pairs = []
    for number, name in enumerate(ENGLISH_MONTHS, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def month_start_from_label(label: Column) -> Column:
    """First day of the month named by an English ``Mon-yyyy`` label, else null.

    The label must be exactly a capitalised English abbreviation, a dash and
    four digits. The month number is looked up and the date built with
    ``make_date``, which is much cheaper per row than a pattern-based parse.
    """
    month = F.try_element_at(_month_numbers(), F.substring(label, 1, 3))
    year = F.substring(label, 5, 4)
    well_formed = (
        (F.length(label) == 8)
        & (F.substring(label, 4, 1) == F.lit("-"))
        & year.rlike("^[0-9]{4}$")
        & month.isNotNull()
    )
    return F.when(well_formed, F.make_date(year.cast("int"), month, F.lit(1)))


def parse_call_timestamp(text: Column) -> Column:
    """Read a call's creation date as a wall-clock timestamp, null when unreadable."""
    return F.when(text.rlike(CALL_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def month_label_of(ts: Column) -> Column:
    """English ``Mon-yyyy`` label of a date or timestamp."""
    return F.date_format(ts, "MMM-yyyy")


def quarter_label_of(ts: Column) -> Column:
    """``Qn-yyyy`` label of a date or timestamp; null when the date is null."""
    return F.concat(F.lit("Q"), F.quarter(ts).cast("string"), F.lit("-"), F.date_format(ts, "yyyy"))


def year_from_text(text: Column) -> Column:
    """Integer year from exported text: '2024' and '2024.0' give 2024, junk gives null."""
    return text.cast("string").try_cast("double").try_cast("int")
