"""Column expressions shared by the operators; all are built-in Spark functions."""

from rxledger.functions.codes import (clean_code, clean_postcode, code_level, is_generic,
                                      starts_with_any)
from rxledger.functions.money import format_money, money_sum, ratio
from rxledger.functions.periods import (file_name, folder_month, month_folder, months_since,
                                        name_month, path_folder, pdpi_month, period_month,
                                        quarter_start)

__all__ = [
    "clean_code", "clean_postcode", "code_level", "file_name", "folder_month", "format_money",
    "is_generic", "money_sum", "month_folder", "months_since", "name_month", "path_folder",
    "pdpi_month", "period_month", "quarter_start", "ratio", "starts_with_any",
]
