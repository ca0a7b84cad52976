"""Text clean-up expressions, all built from Spark's JVM-side functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at the ends of typed text: ASCII space, tab, line feed,
# vertical tab, form feed, carriage return, and the Unicode spaces no-break
# (U+00A0), en quad to hair space (U+2000-U+200A), narrow no-break (U+202F),
# medium mathematical (U+205F), ideographic (U+3000) and line/paragraph
# separators (U+2028, U+2029). Spark's ``trim`` removes only ASCII spaces.
WHITE_SPACE = (" \t\n\u000b\f\r\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# A plain decimal numeral: optional sign, digits with an optional fraction, or
# a bare fraction. No exponent, currency sign, grouping or words.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_outer(col: Column) -> Column:
    """Remove leading and trailing white space, keeping nulls null (no regex)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters and
    lower-case the rest; other characters stay as they are.

    ``ALPHA-BETA (INDIA) A&B 3M LTD.`` becomes ``Alpha-Beta (India) A&B 3M Ltd.``
    (``initcap`` alone would give ``Alpha-beta``).
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def parse_decimal(col: Column, precision: int, scale: int,
                  default: Column | float | None = None) -> Column:
    """Read money-like text as ``DECIMAL(precision, scale)``.

    Every comma and the outer white space are removed; what is left must be a
    plain decimal numeral (optional sign), which is rounded half up to
    ``scale`` places. Anything else (currency signs, words, blank, null, or a
    value too large for the type) gives ``default``.
    """
    cleaned = strip_outer(F.replace(col, F.lit(","), F.lit("")))
    parsed = F.when(cleaned.rlike(PLAIN_DECIMAL),
                    cleaned.try_cast(f"decimal({precision},{scale})"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(f"decimal({precision},{scale})"))


def is_plain_decimal(col: Column) -> Column:
    """True when the text, without commas and outer space, is a plain numeral."""
    cleaned = strip_outer(F.replace(col, F.lit(","), F.lit("")))
    return F.coalesce(cleaned.rlike(PLAIN_DECIMAL), F.lit(False))


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Round a number (double or decimal) half up into ``DECIMAL(p, s)``.

    A double is taken at its shortest decimal form, so 0.1 stays 0.1.
    """
    return col.try_cast(f"decimal({precision},{scale})")
