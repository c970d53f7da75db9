"""Number parsing for the text prices and volumes of both feeds.

All three readers are plain Spark expressions (translate, regexp, try_cast), so they run
inside whole-stage codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.util import as_column

# First signed decimal number in a text: optional sign, digits, optional point, digits.
FIRST_NUMBER_PATTERN = r"[+-]?[0-9]*\.?[0-9]+"

# A whole decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
WHOLE_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def clean_number(text: Column | str) -> Column:
    """Read the first signed decimal number of a free-text price or volume.

    ASCII spaces and commas are deleted first, so ``'1 234.50'`` and ``'1,234.50'`` read as
    1234.5 and ``'12,5'`` as 125. A lone ``'-'`` is missing. Exponents are not understood
    (``'1e-05'`` reads 1) and trailing text is ignored (``'12.5(c)'`` reads 12.5). Text with
    no digits gives null.
    """
    stripped = F.translate(as_column(text), " ,", "")
    found = F.regexp_extract(stripped, FIRST_NUMBER_PATTERN, 0)
    return F.when(stripped != F.lit("-"), found.try_cast("double"))


def decimal_comma_number(text: Column | str) -> Column:
    """Read a number written with a decimal comma; the whole text must be the number.

    Each comma becomes a point and ASCII spaces are deleted. ``'-'``, ``'nan'`` (any case) and
    empty text are missing; anything that is not a complete number (``'12.5(c)'``,
    ``'1,234.50'``) gives null. Exponents are accepted.
    """
    t = F.regexp_replace(F.translate(as_column(text), ",", "."), " ", "")
    missing = (t == F.lit("-")) | (F.lower(t) == F.lit("nan")) | (t == F.lit(""))
    whole = t.rlike("^" + WHOLE_NUMBER_PATTERN + r"\z")
    return F.when(~missing & whole, t.try_cast("double"))


def strict_number(text: Column | str) -> Column:
    """Read a complete decimal number, allowing surrounding white space; else null.

    A lone ``'-'`` (the listings' mark for a missing price) is null, as is any text that is not
    a complete number, such as ``'1,234.50'`` or ``'12,5'``.
    """
    t = F.regexp_replace(as_column(text), r"^\s+|\s+$", "")
    return F.when((t != F.lit("-")) & t.rlike("^" + WHOLE_NUMBER_PATTERN + "$"), t.try_cast("double"))
