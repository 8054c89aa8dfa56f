"""String expressions: Unicode-aware trimming and column-name standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.isspace()`` accepts: tab, newline, U+000B to
# U+000D, U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.  Spark's ``trim`` only removes
# the plain space, so the full set is passed to ``btrim``.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column | str) -> Column:
    """Trim Unicode white space at both ends; null stays null, '' stays ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or only white space (null for null)."""
    return F.length(strip_unicode(col)) == 0


def standard_name(name: str) -> str:
    """Lower-case, trim, and replace each remaining space by ``_``.

    Accents and punctuation stay; two spaces give two underscores.
    """
    return name.lower().strip().replace(" ", "_")
