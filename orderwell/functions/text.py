"""Text tests and lenient parsing for raw, all-string order columns.

Every pattern is anchored with ``\\A`` and ``\\z``: Java's ``$`` also matches
before a final line break, which would let ``"12\\n"`` pass as a number. The
same pattern text is valid for Java regular expressions (Spark) and RE2
(DuckDB), so the reference SQL in this package can reuse it verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space: Unicode White_Space (tab, line
# breaks, space, next line, no-break space, the U+2000 block, line and
# paragraph separators, narrow and medium spaces, ideographic space) plus the
# information separators U+001C to U+001F, as Python's str.isspace() has it.
WHITE_SPACE = (
    r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# A placeholder is "{", then anything but a line feed, then "}".
PLACEHOLDER_PATTERN = r"\{[^\n]*\}"

# Empty, or white space only.
BLANK_PATTERN = rf"\A[{WHITE_SPACE}]*\z"

# A lenient decimal number: optional white space and sign, digits with an
# optional point and fraction or a point and digits, optional exponent.
NUMBER_PATTERN = (
    rf"\A[{WHITE_SPACE}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    rf"[{WHITE_SPACE}]*\z"
)

# Unsigned digits with an optional point and fraction; no sign, space or exponent.
UNSIGNED_PATTERN = r"\A[0-9]+\.?[0-9]*\z"

# Optional minus, digits, optional point followed by digits.
SIGNED_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# The same white space characters as a plain set, for trimming without a regex.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# ISO calendar date text, YYYY-MM-DD.
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_placeholder(c: Column | str) -> Column:
    """True when the text holds ``{...}`` without a line feed inside; False for NULL.

    The byte search for ``{`` runs first, so most values never reach the regex.
    """
    c = _col(c).cast("string")
    return F.coalesce(c.contains("{") & c.rlike(PLACEHOLDER_PATTERN), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c).cast("string")
    return F.coalesce(c.rlike(BLANK_PATTERN), F.lit(True))


def is_number(c: Column | str) -> Column:
    """True when the text is a finite number in the lenient grammar; False for NULL."""
    return to_number(c).isNotNull()


def to_number(c: Column | str) -> Column:
    """Lenient parse to double: NULL unless the text is a finite number.

    The pattern guard comes first because ``try_cast`` alone also accepts
    ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    c = _col(c).cast("string")
    # The cast itself trims characters up to U+0020; only text with other
    # white space at its edges (no-break space and the like) needs the trim.
    parsed = F.coalesce(c.try_cast("double"), F.btrim(c, F.lit(WHITE_SPACE_CHARS)).try_cast("double"))
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(parsed) < F.lit(_INF)), parsed)


def is_unsigned(c: Column | str) -> Column:
    """True when the text is unsigned digits with an optional point; False for NULL."""
    return F.coalesce(_col(c).cast("string").rlike(UNSIGNED_PATTERN), F.lit(False))


def unsigned_number(c: Column | str) -> Column:
    """The value as a double when the text matches the unsigned pattern, else NULL."""
    c = _col(c).cast("string")
    return F.when(c.rlike(UNSIGNED_PATTERN), c.try_cast("double"))


def to_order_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date; NULL for other spellings or impossible dates."""
    c = _col(c).cast("string")
    return F.when(c.rlike(_ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
