"""Column expressions shared by the operators and plans."""

from quotelake.functions.numbers import clean_number, decimal_comma_number, strict_number
from quotelake.functions.symbols import (
    ends_with_nv,
    is_euro,
    normalized_header,
    vendor_prefix,
    vendor_ticker,
)
from quotelake.functions.timestamps import capture_time, midnight, trading_day

__all__ = [
    "capture_time",
    "clean_number",
    "decimal_comma_number",
    "ends_with_nv",
    "is_euro",
    "midnight",
    "normalized_header",
    "strict_number",
    "trading_day",
    "vendor_prefix",
    "vendor_ticker",
]
