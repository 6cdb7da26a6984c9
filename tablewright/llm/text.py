"""Column expressions for text that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return part words;
# every other character, other Unicode spaces included, belongs to a word.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lowered and every other character unchanged.

    ``lower`` would also change accented letters; it is used only where the
    text has no character beyond ASCII, as it is much faster there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array where it has none."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def window_hashes(hashes: str, size: int) -> Column:
    """One hash for each run of ``size`` neighbours in an array column of hashes.

    Empty where the array is shorter than a run.
    """
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, size)]))
