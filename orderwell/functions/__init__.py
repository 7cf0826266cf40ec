"""Column builders shared by the operators (pure ``Column`` expressions)."""

from orderwell.functions.text import (
    BLANK_PATTERN,
    NUMBER_PATTERN,
    PLACEHOLDER_PATTERN,
    SIGNED_DECIMAL_PATTERN,
    UNSIGNED_PATTERN,
    WHITE_SPACE,
    has_placeholder,
    is_blank,
    is_number,
    is_unsigned,
    to_number,
    to_order_date,
    unsigned_number,
)
from orderwell.functions.arithmetic import percent_1dp, percentage, tax
from orderwell.functions.keys import surrogate_key

__all__ = [
    "BLANK_PATTERN",
    "NUMBER_PATTERN",
    "PLACEHOLDER_PATTERN",
    "SIGNED_DECIMAL_PATTERN",
    "UNSIGNED_PATTERN",
    "WHITE_SPACE",
    "has_placeholder",
    "is_blank",
    "is_number",
    "is_unsigned",
    "percent_1dp",
    "percentage",
    "surrogate_key",
    "tax",
    "to_number",
    "to_order_date",
    "unsigned_number",
]
