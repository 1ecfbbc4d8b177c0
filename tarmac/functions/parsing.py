"""Column expressions that read the raw text fields of delivered records.

Every raw field arrives as text and may be dirty. These helpers turn it into
typed values without ever failing: text that cannot be read becomes null, so
one bad record never stops a job. All of them are built-in Spark expressions,
so they stay inside whole-stage code generation and push down like any other
column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.columns import as_column

# Characters that a numeric cast accepts but plain decimal text never holds:
# hexadecimal literals (0x1p3) and type suffixes (1.5d, 2f).
NOT_DECIMAL_CHARS = "[xXdDfF]"

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Airport codes: exactly three characters from A-Z and 0-9; carriers: two.
AIRPORT_CODE_PATTERN = r"^[A-Z0-9]{3}\z"
CARRIER_CODE_PATTERN = r"^[A-Z0-9]{2}\z"


def parse_number(text) -> Column:
    """Text to a finite double; unreadable or non-finite text gives null.

    Accepts plain decimal text such as "-3.00", "12", ".5" or "1e3", with
    white space around it. A cast alone would also accept NaN, Infinity,
    hexadecimal and type-suffixed forms: non-finite results are dropped, and
    text holding a hexadecimal or suffix letter is rejected. This costs a
    cast and a one-character-class scan, several times cheaper than matching
    a full decimal pattern.
    """
    c = as_column(text)
    value = c.try_cast("double")
    return F.when((F.abs(value) < F.lit(float("inf"))) & ~c.rlike(NOT_DECIMAL_CHARS), value)


def whole_number(value) -> Column:
    """A double truncated toward zero to a long (-5.7 gives -5); null stays null.

    Figures that a long cannot hold count as unreadable.
    """
    c = as_column(value)
    return F.when(F.abs(c) < F.lit(float(1 << 63)), F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)))


def parse_whole(text) -> Column:
    """Text holding a whole number (such as an hhmm time, "0930" or "930")
    to an int, white space around it ignored; anything else gives null."""
    return as_column(text).try_cast("int")


def parse_date(text) -> Column:
    """Text written yyyy-MM-dd to a date if it is a real calendar date, else null."""
    c = as_column(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_one(text) -> Column:
    """True when a 0/1 flag text (such as "1.00") reads as exactly 1."""
    return parse_number(text) == 1.0


def valid_airport(code) -> Column:
    return F.coalesce(as_column(code).rlike(AIRPORT_CODE_PATTERN), F.lit(False))


def valid_carrier(code) -> Column:
    return F.coalesce(as_column(code).rlike(CARRIER_CODE_PATTERN), F.lit(False))
