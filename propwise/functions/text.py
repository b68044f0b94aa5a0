"""String cleaning expressions.

Raw exports arrive padded, with Unicode spaces and mixed number spellings.
These expressions normalise them inside the JVM, so they stay in whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a plain whitespace split removes: Unicode White_Space (tab,
# line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, the spaces U+2000..U+200A, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space) plus the information separators U+001C..U+001F.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove every whitespace character anywhere in the value; null stays null.

    ``translate`` with an empty replacement deletes the listed characters in
    one pass over the code points, a few times cheaper than a Unicode regex.
    """
    return F.translate(_col(c), WHITESPACE_CHARS, "")


def parse_decimal(c) -> Column:
    """Stripped text as a double when it is a decimal number, else null.

    ``'NA'``, empty text and anything else non-numeric (``'1d'``) give null; a
    plain cast would accept Java suffixes such as ``'1d'``.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def canonical_code(c) -> Column:
    """One spelling per numeric code: ``'1'``, ``'1.0'`` and ``' 1'`` give ``'1'``.

    Integral numbers print without a decimal point, other numbers as the
    shortest decimal; non-numeric text is kept as stripped.
    """
    s = strip_ws(c)
    # Taken from the text itself, so codes of any length keep all their digits.
    plain = F.regexp_replace(s, r"^\+?(-?)0*([0-9]+)(?:\.0*|(\.[0-9]*[1-9])0*)?$", "$1$2$3")
    return F.when(s.rlike(DECIMAL_PATTERN), F.when(plain == "-0", "0").otherwise(plain)).otherwise(s)


def category_token(c) -> Column:
    """Lower-cased text with ``'-'`` read as ``'_'``, for indicator column names."""
    return F.regexp_replace(F.lower(_col(c).cast("string")), "-", "_")


def month_date(c) -> Column:
    """A ``YYYY-MM`` text (padding allowed) as the date of the month's first day."""
    return F.try_to_date(strip_ws(c), "yyyy-MM")


def open_date_key(c="open_date") -> Column:
    """The stripped open date that, with the customer, identifies an account."""
    return strip_ws(c)
