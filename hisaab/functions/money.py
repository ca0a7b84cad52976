"""Money rendering for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def format_rupees(amount: Column) -> Column:
    """Whole rupees with thousands separators: ``₹1,234,568``.

    Rounds half to even (2.5 gives ₹2); the minus follows the symbol
    (``₹-1,200``). Null stays null.
    """
    return F.when(amount.isNotNull(), F.concat(F.lit(RUPEE), F.format_number(amount, 0)))
