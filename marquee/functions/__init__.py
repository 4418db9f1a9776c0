"""Column expressions: text clean-up and catalogue-specific derivations."""

from marquee.functions.movie import (
    AWARDED_FLAG,
    DEFAULT_PAIR_BONUS,
    OTHER_DECADE,
    adjusted_popularity,
    decade_bucket,
    is_awarded,
    is_strict_int,
    pair_key,
    parse_int_lenient,
    unawarded_indicator,
    with_bonus,
)
from marquee.functions.text import (
    CONTROL_AND_SPACE,
    empty_to_null,
    is_blank,
    is_present,
    strip_leading_bom,
    strip_one_trailing_cr,
    trim_text,
)

__all__ = [
    "AWARDED_FLAG", "CONTROL_AND_SPACE", "DEFAULT_PAIR_BONUS", "OTHER_DECADE",
    "adjusted_popularity", "decade_bucket", "empty_to_null", "is_awarded",
    "is_blank", "is_present", "is_strict_int", "pair_key", "parse_int_lenient",
    "strip_leading_bom", "strip_one_trailing_cr", "trim_text",
    "unawarded_indicator", "with_bonus",
]
