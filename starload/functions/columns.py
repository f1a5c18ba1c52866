"""Column expressions used to type and cleanse raw feed text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price text: a signed decimal number, optionally padded with white space.
PRICE_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# Transaction date text: exactly yyyy-MM-dd, nothing around it; year 0000 is no calendar year.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Delivery time written in a file name: 14 digits, day first.
# The open end of a type-2 validity range.
OPEN_END_DATE = "9999-12-31"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip the space character at both ends; tabs and no-break spaces stay."""
    return F.trim(col_(c))


def title_name(c: str | Column) -> Column:
    """Title-case a person's name and strip spaces: the first letter of the text
    and every letter after a space upper case, all others lower case."""
    return F.trim(F.initcap(col_(c)))


def clean_email(c: str | Column) -> Column:
    return F.lower(F.trim(col_(c)))


def price_from_text(c: str | Column) -> Column:
    """Raw price text to DECIMAL(10,2), rounding half up.

    Text that is not a plain signed decimal number (thousands separators,
    words, empty text) or that needs more than eight integer digits gives NULL.
    """
    text = col_(c)
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("decimal(10,2)"))


def date_from_text(c: str | Column) -> Column:
    """Strict yyyy-MM-dd parse: NULL for any other layout or an impossible date."""
    text = col_(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def delivery_ts_from_name(c: str | Column, prefix: str | None = None) -> Column:
    """Delivery time (TIMESTAMP_NTZ) written in a delivery file name.

    With a prefix, the first occurrence of ``<prefix>_<14 digits>.csv`` is
    used (more text may follow, as in ``.csv.bak``); without one, the 14
    digits right before the final ``.csv``. NULL when absent or not a real
    date and time (31 February, hour 24, second 60).
    """
    name = col_(c)
    if prefix is None:
        digits = F.regexp_extract(name, r"_([0-9]{14})\.csv$", 1)
    else:
        digits = F.regexp_extract(name, r"\Q" + prefix + r"\E_([0-9]{14})\.csv", 1)
    # DDMMYYYYHHMMSS as ISO text, so no session time zone takes part.
    iso = F.regexp_replace(digits, r"^(..)(..)(....)(..)(..)(..)$", "$3-$2-$1T$4:$5:$6")
    return F.when(digits != "", iso.try_cast("timestamp_ntz"))


def utc_instant(wall_clock: Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock time read as UTC, independent of the session zone."""
    seconds = (
        F.unix_date(F.to_date(wall_clock)).cast("long") * 86400
        + F.hour(wall_clock) * 3600
        + F.minute(wall_clock) * 60
        + F.second(wall_clock)
    )
    return F.timestamp_seconds(seconds)


def run_timestamp(run_date: Column, hour: int = 6) -> Column:
    """The instant (TIMESTAMP) of a daily run: ``run_date`` at ``hour``:00 UTC."""
    return F.timestamp_seconds(F.unix_date(run_date).cast("long") * 86400 + hour * 3600)


def amount(quantity: str | Column, unit_price: str | Column) -> Column:
    """Quantity times unit price as DECIMAL(10,2); NULL when either is NULL.

    The product is exact in DECIMAL(21,2) before it is stored with two places.
    A product too large for DECIMAL(10,2) is NULL as well, so one bad line
    fails the amount checks of the gate instead of aborting the whole load.
    """
    price = col_(unit_price)
    return F.when(
        price.isNotNull(),
        (col_(quantity).cast("decimal(10,0)") * price).try_cast("decimal(10,2)"),
    )


def nulls_last_key(*cols: str | Column) -> list[Column]:
    """Ascending sort expressions with NULLs last, for tie-breaking."""
    return [col_(c).asc_nulls_last() for c in cols]
