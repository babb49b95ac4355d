"""Column expressions shared by every job."""

from trialkit.functions.text import (
    NULL_TOKENS,
    CSV_NULL_TOKENS,
    null_tokens_to_null,
    strip_unicode,
    normalize_header,
    fold_alnum,
)
from trialkit.functions.keys import study_key
from trialkit.functions.dates import lenient_date, strict_date
from trialkit.functions.statuses import (
    LOADER_VALID_STATUSES,
    TABLE_ALLOWED_STATUSES,
    STATUS_MAPPING,
    map_status,
)
from trialkit.functions.conditions import split_conditions
from trialkit.functions.numbers import pct, round_ratio

__all__ = [
    "NULL_TOKENS",
    "CSV_NULL_TOKENS",
    "null_tokens_to_null",
    "strip_unicode",
    "normalize_header",
    "fold_alnum",
    "study_key",
    "lenient_date",
    "strict_date",
    "LOADER_VALID_STATUSES",
    "TABLE_ALLOWED_STATUSES",
    "STATUS_MAPPING",
    "map_status",
    "split_conditions",
    "pct",
    "round_ratio",
]
