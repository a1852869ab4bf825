"""Column expressions shared by the operators and jobs."""

from spendscore.functions.amounts import (
    is_grouped_number,
    parse_amount,
    parse_amount_exact,
    split_first_space,
)
from spendscore.functions.arith import per_capita, period_mean, rate_per_base, ratio, share_of_total
from spendscore.functions.keys import compact_key, letters_key, strip_space, unit_key
from spendscore.functions.names import normalize_name, normalize_names

__all__ = [
    "compact_key",
    "is_grouped_number",
    "letters_key",
    "normalize_name",
    "normalize_names",
    "parse_amount",
    "parse_amount_exact",
    "per_capita",
    "period_mean",
    "rate_per_base",
    "ratio",
    "share_of_total",
    "split_first_space",
    "strip_space",
    "unit_key",
]
