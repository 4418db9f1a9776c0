"""Text clean-up expressions shared by every analysis.

All of them are built-in Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from names, genres and award flags: every code point
# from U+0000 to U+0020 (control characters and the plain space).  Tabs go,
# a no-break space (U+00A0) stays.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x00, 0x21))

# Byte-order mark some delivered files start with.
BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip U+0000-U+0020 from both ends; a whitespace-only value becomes ''."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_present(c: Column | str) -> Column:
    """Not null and not the empty string (whitespace-only still counts)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Empty or made only of U+0000-U+0020 characters (null is not blank)."""
    return trim_text(c) == F.lit("")


def empty_to_null(c: Column | str) -> Column:
    """Map the empty string to null, keep everything else as written."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def strip_one_trailing_cr(c: Column | str) -> Column:
    """Remove a single trailing carriage return left by CRLF files."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_leading_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    c = _col(c)
    return F.when(c.startswith(BYTE_ORDER_MARK), c.substr(F.lit(2), F.length(c))).otherwise(c)
