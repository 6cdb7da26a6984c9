"""Text cleaning expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (29 of them): ASCII tab to
# carriage return, the four information separators, space, NEL, no-break
# space, ogham space, the U+2000 block, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic space.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner whitespace stays."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def normalize_label(col: Column) -> Column:
    """Upper-case and turn '/' and ',' into '-' (market labels)."""
    return F.translate(F.upper(col), "/,", "--")
