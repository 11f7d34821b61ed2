"""Risk-flag repair.

The risk provider delivers flags as free text.  Valid levels are 0 (clean),
1 (suspicious) and 2 (confirmed).  A flag is read row by row: the text is
trimmed and read as a number, so ``1.0`` and `` 2`` are valid, while null,
empty text, words, ``1.5`` or ``7`` are invalid and count as level 0.  The
row itself is always kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The valid risk levels: 0 clean, 1 suspicious, 2 confirmed.
VALID_LEVELS = (0, 1, 2)

# A plain number: optional sign, digits with an optional fraction, optional
# exponent.  Spark's own cast also accepts forms such as "1d" or hex floats,
# which a risk feed never means as numbers.
_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def flag_number(raw: Column | str) -> Column:
    """The trimmed flag text read as a double, or null when it is not a number."""
    text = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def flag_is_valid(raw: Column | str) -> Column:
    """True when the trimmed text reads as 0, 1 or 2; never null."""
    number = flag_number(raw)
    return F.coalesce(number.isin(*VALID_LEVELS), F.lit(False))


def flag_level(raw: Column | str) -> Column:
    """The repaired level: the number when it is 0, 1 or 2, else 0; never null."""
    number = flag_number(raw)
    return F.when(number.isin(*VALID_LEVELS), number.cast("int")).otherwise(F.lit(0))
