"""Money: text amounts to decimal(15,2) without passing through binary floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import NUMBER_PATTERN, col_of

MONEY = "decimal(15,2)"
# decimal(15,2) holds at most 13 integer digits.
MAX_ABS = 10 ** 13


def parse_amount(text) -> Column:
    """Amount from a JSON number or numeric string: trimmed, rounded half away from zero to cents.

    NULL for NaN, infinity, empty text, commas, other junk, or more than 13 integer digits.
    The text is read as decimal(38,18), so sub-cent digits round exactly.
    """
    t = F.trim(col_of(text))
    wide = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))
    cents = F.round(wide, 2)
    return F.when(F.abs(cents) < F.lit(MAX_ABS), cents.cast(MONEY))


def to_cents(amount) -> Column:
    return (col_of(amount) * 100).cast("long")


def from_cents(cents) -> Column:
    return (col_of(cents).cast("decimal(38,0)") / 100).cast(MONEY)
