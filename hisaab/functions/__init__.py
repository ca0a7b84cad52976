"""Column expressions shared by the operators (all JVM-side built-ins)."""

from hisaab.functions.dates import (FY_MONTHS, date_part, fiscal_year, fiscal_year_start,
                                    local_date, month_name, parse_ledger_date)
from hisaab.functions.money import format_rupees
from hisaab.functions.tags import (sale_note, tag_asset_class, tag_qty, tag_qty_text,
                                   tag_ticker)
from hisaab.functions.text import (is_plain_decimal, parse_decimal, strip_outer, title_case,
                                   to_decimal)

__all__ = [
    "FY_MONTHS", "date_part", "fiscal_year", "fiscal_year_start",
    "format_rupees", "is_plain_decimal", "local_date", "month_name", "parse_decimal",
    "parse_ledger_date", "sale_note", "strip_outer", "tag_asset_class",
    "tag_qty", "tag_qty_text", "tag_ticker", "title_case", "to_decimal",
]
