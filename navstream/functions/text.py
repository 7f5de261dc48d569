"""Text expressions.

White space here is the Unicode White_Space property (space, tab, line
breaks, no-break space, ideographic space and the like), which is what Java's
``\\s`` matches under the ``(?U)`` flag.  Zero-width space is not white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WS = r"(?U)^\s+|\s+$"
_RUN_WS = r"(?U)\s+"
_SIGNED_ASCII_INT = r"^[+-]?[0-9]+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner white space is kept."""
    return F.regexp_replace(col, _EDGE_WS, "")


def split_ws(col: Column) -> Column:
    """Split an already stripped string on runs of Unicode white space."""
    return F.split(col, _RUN_WS)


def ascii_bigint(token: Column) -> Column:
    """An optionally signed ASCII decimal integer token as BIGINT, else null.

    Digit forms other than ASCII (full-width digits, underscores, fractions)
    and values outside the BIGINT range give null.
    """
    return F.when(token.rlike(_SIGNED_ASCII_INT), token.try_cast("bigint"))


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8 text; invalid UTF-8 gives null."""
    return F.try_validate_utf8(binary.cast("string"))
