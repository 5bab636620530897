"""Column expressions shared by the jobs: text clean-up and parsing."""

from kegline.functions.text import (
    collapse_whitespace, nfc, standardize, standardize_nfc, trim_whitespace, words,
)
from kegline.functions.parse import (
    decimal_or_null, phone_digits, phone_e164, stamp_to_timestamp, website_host,
)

__all__ = [
    "collapse_whitespace", "nfc", "standardize", "standardize_nfc",
    "trim_whitespace", "words", "decimal_or_null", "phone_digits",
    "phone_e164", "stamp_to_timestamp", "website_host",
]
