"""Trade tags inside free-text ledger notes.

A note such as ``[Ticker: ABC, Qty: 2.5, Class: Equity]`` records a trade; a
sale is written back as ``[Ticker: ABC, Qty: -4.000000] Sold Asset``. The three
tags are searched independently and the first match of each counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the three tags (case-sensitive). Ticker and class run to the
# next ',' or ']' keeping trailing spaces; quantity takes digits, '.' and '-'.
TICKER_PATTERN = r"\[Ticker:\s*([^,\]]+)"
QTY_PATTERN = r"Qty:\s*([0-9.-]+)"
CLASS_PATTERN = r"Class:\s*([^,\]]+)"


def _first_match(text: Column, pattern: str) -> Column:
    # regexp_extract returns '' when nothing matches; each group needs at
    # least one character, so '' always means "no match".
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def tag_ticker(details: Column) -> Column:
    """Ticker after the first ``[Ticker:``, or null."""
    return _first_match(details, TICKER_PATTERN)


def tag_qty_text(details: Column) -> Column:
    """Raw quantity text after the first ``Qty:``, or null."""
    return _first_match(details, QTY_PATTERN)


def tag_qty(details: Column) -> Column:
    """Quantity as DECIMAL(18,6); missing or unreadable (``1.2.3``) gives 0."""
    return F.coalesce(tag_qty_text(details).try_cast("decimal(18,6)"),
                      F.lit(0).cast("decimal(18,6)"))


def tag_asset_class(details: Column) -> Column:
    """Asset class after the first ``Class:``, or null."""
    return _first_match(details, CLASS_PATTERN)


def sale_note(ticker: Column, qty: Column) -> Column:
    """Note written for a sale: the ticker and the negated quantity printed
    with exactly six plain decimals, so the trade tag reads it back."""
    negated = (-(qty.try_cast("decimal(24,6)"))).cast("string")
    return F.concat(F.lit("[Ticker: "), ticker, F.lit(", Qty: "), negated,
                    F.lit("] Sold Asset"))
