"""Column expressions shared by the operators; all built from Spark's own functions."""

from shelfline.functions.numeric import (
    change_ratio, dec, half_even, half_up, safe_ratio,
)
from shelfline.functions.text import (
    CORE_EXCLUDED, HOLD_NOTES, SALES_EXCLUDED, STOCK_EXCLUDED,
    code_of_item, division_key, first_digits, is_eleven_digits, label_letters, season_of_code,
)

__all__ = [
    "CORE_EXCLUDED", "HOLD_NOTES", "SALES_EXCLUDED", "STOCK_EXCLUDED",
    "change_ratio", "code_of_item", "dec", "division_key", "first_digits",
    "half_even", "half_up", "is_eleven_digits", "label_letters", "safe_ratio", "season_of_code",
]
