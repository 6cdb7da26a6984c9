"""Positional benefit masks held as digit text, position 1 leftmost.

A mask arrives as text that may have lost its leading zeros, may end in a
spreadsheet's ``.0`` and may be NULL. These column expressions restore the
canonical form and read single positions, all as built-in Spark
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits, optionally followed by one trailing ".0".
VALID_MASK_PATTERN = r"^[0-9]+(\.0)?\z"


def mask_is_valid(col: Column) -> Column:
    """TRUE for NULL or digit text with at most one trailing ``.0``."""
    return col.isNull() | col.rlike(VALID_MASK_PATTERN)


def _significant_digits(col: Column, strict: bool, label: str) -> Column:
    """NULL as '0', trailing '.0' dropped, leading zeros stripped ('0' if none left)."""
    text = F.coalesce(col, F.lit("0"))
    if strict:
        text = F.when(
            text.rlike(VALID_MASK_PATTERN), text
        ).otherwise(F.raise_error(F.concat(F.lit(f"invalid mask in {label}: "), text)))
    stripped = F.regexp_replace(F.regexp_replace(text, r"\.0$", ""), "^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def _pad(digits: Column, width: int) -> Column:
    # Spark's lpad truncates longer input, so pad to the longer of the two.
    return F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), "0")


def mask_normalize(col: Column, width: int, strict: bool = True, label: str = "mask") -> Column:
    """Canonical mask text: significant digits left-padded to ``width``, never cut.

    With ``strict`` the expression raises on text other than digits and one
    trailing ``.0``, which stops the job instead of scoring garbage.
    """
    return _pad(_significant_digits(col, strict, label), width)


def mask_normalize_legacy(col: Column, width: int = 11, strict: bool = True, label: str = "mask") -> Column:
    """Legacy padding of the value-based mask.

    A mask of exactly ``width`` significant digits is kept; anything else is
    padded to ``width - 1`` and gets one '0' appended, so an 11-wide mask that
    starts with 0 reads as a 10-wide one shifted left by a position.
    """
    digits = _significant_digits(col, strict, label)
    return F.when(F.length(digits) == width, digits).otherwise(
        F.concat(_pad(digits, width - 1), F.lit("0"))
    )


def mask_flag(mask: Column, position: int) -> Column:
    """Position ``position`` (1 = leftmost): 1 for '1', 0 for '0', NULL otherwise."""
    ch = F.substring(mask, position, 1)
    return F.when(ch == "1", F.lit(1)).when(ch == "0", F.lit(0))


def mask_set(mask: Column, position: int) -> Column:
    """1 when position ``position`` holds '1', else 0 (another digit counts as unset)."""
    return F.when(F.substring(mask, position, 1) == "1", F.lit(1)).otherwise(F.lit(0))


def mask_flags(mask: Column, width: int) -> Column:
    """ARRAY<INT> of the first ``width`` positions as decoded by :func:`mask_flag`."""
    return F.array(*[mask_flag(mask, i) for i in range(1, width + 1)])


def mask_decode(df: DataFrame, col: str, width: int, prefix: str = "pos_") -> DataFrame:
    """Add ``pos_1..pos_<width>`` INT columns decoding a normalized mask column."""
    return df.withColumns({f"{prefix}{i}": mask_flag(F.col(f"`{col}`"), i) for i in range(1, width + 1)})
