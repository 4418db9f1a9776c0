"""Column expressions with the catalogue's own meaning: decades, award
flags, the pair bonus, and number parsing for delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import _col, trim_text

# Decades reported on their own; every other year shares the catch-all bucket.
FIRST_DECADE_YEAR = 1920
LAST_DECADE_YEAR = 1999
OTHER_DECADE = "other"

# Award flag that counts as "won an award" after trimming; case matters.
AWARDED_FLAG = "Yes"

# Bonus added to a film's popularity before pair scores are averaged.
DEFAULT_PAIR_BONUS = 0.1

# Documented domains of the numeric columns, both ends included.
YEAR_DOMAIN = (1920, 1997)
LENGTH_DOMAIN = (5, 450)
POPULARITY_DOMAIN = (0, 100)

# Number text accepted by the lenient and the strict readers.
LENIENT_INT_PATTERN = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"
STRICT_INT_PATTERN = r"^-?[0-9]+\z"


def decade_bucket(year: Column | str) -> Column:
    """'1920-1929' ... '1990-1999' for 1920-1999, 'other' for any other
    year, null for a null year."""
    y = _col(year)
    start = y - y % 10
    label = F.concat(start.cast("string"), F.lit("-"), (start + 9).cast("string"))
    return (F.when(y.between(FIRST_DECADE_YEAR, LAST_DECADE_YEAR), label)
            .when(y.isNotNull(), F.lit(OTHER_DECADE)))


def is_awarded(awards: Column | str) -> Column:
    """True only when the trimmed flag is exactly 'Yes'; null gives false."""
    return F.coalesce(trim_text(awards) == F.lit(AWARDED_FLAG), F.lit(False))


def unawarded_indicator(awards: Column | str) -> Column:
    """0 when the film won an award, else 1 (the pair bonus applies to 1)."""
    return F.when(is_awarded(awards), F.lit(0)).otherwise(F.lit(1))


def with_bonus(popularity: Column | str, bonus: float = DEFAULT_PAIR_BONUS) -> Column:
    """p + p*bonus rounded half up in double arithmetic, as a bigint; not capped."""
    p = _col(popularity).cast("double")
    return F.floor(p + p * F.lit(float(bonus)) + F.lit(0.5)).cast("bigint")


def adjusted_popularity(popularity: Column | str, awards: Column | str,
                        bonus: float = DEFAULT_PAIR_BONUS,
                        bonus_for: str = "unawarded") -> Column:
    """Per-film value used by pair scores.

    ``bonus_for='unawarded'`` gives the bonus to films whose flag is not
    'Yes' (the catalogue's historic scoring); ``'awarded'`` flips it.
    """
    if bonus_for not in ("unawarded", "awarded"):
        raise ValueError("bonus_for must be 'unawarded' or 'awarded'")
    p = _col(popularity)
    awarded = is_awarded(awards)
    gets_bonus = ~awarded if bonus_for == "unawarded" else awarded
    return F.when(gets_bonus, with_bonus(p, bonus)).otherwise(p.cast("bigint"))


def pair_key(actor: Column | str, actress: Column | str) -> Column:
    """'actor;actress' from the trimmed names, actor first."""
    return F.concat(trim_text(actor), F.lit(";"), trim_text(actress))


def parse_int_lenient(text: Column | str) -> Column:
    """32-bit integer when the trimmed text is a sign and digits, else null
    (covers '7.5', 'n/a', '1e2', '1960s', overflow).  The cast trims by itself."""
    t = _col(text)
    return F.when(t.rlike(LENIENT_INT_PATTERN), t.try_cast("int"))


def is_strict_int(text: Column | str) -> Column:
    """Exactly an optional '-' and digits that fit in 32 bits, no padding."""
    t = _col(text)
    return F.coalesce(t.rlike(STRICT_INT_PATTERN) & t.try_cast("int").isNotNull(),
                      F.lit(False))
