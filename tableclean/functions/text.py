"""Text normalisation expressions with Python's string semantics.

Java regular expressions treat ``\\s`` as ASCII-only and ``initcap`` starts a
word only after a space, so both are adapted here to match ``str.strip`` and
``str.title``, which the hand-kept exports were designed around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"

# Characters Python calls "cased": lower case, upper case and title case letters.
CASED_CLASS = r"[\p{IsLowercase}\p{IsUppercase}\p{Lt}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove outer Unicode whitespace (tab, newline, no-break space, ...)."""
    return F.regexp_replace(_col(c), rf"(?U)^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def title_case(c, strip: bool = True) -> Column:
    """``str.strip().title()``: a cased letter after an uncased character starts a word.

    The text is cut before every cased character that follows an uncased one;
    each piece then starts with its only word start, so ``initcap`` of the piece
    upper-cases exactly that letter and lower-cases the rest.  Null stays null.
    """
    text = strip_space(c) if strip else _col(c)
    pieces = F.split(text, rf"(?U)(?<!{CASED_CLASS})(?={CASED_CLASS})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock time of a timestamp, whatever the session time zone."""
    local = _col(ts).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)


def utc_text(ts, seconds_only: bool = False) -> Column:
    """Render a timestamp as ISO text 'yyyy-MM-dd HH:mm:ss[.ffffff]' in UTC.

    Fractional seconds appear only when present; ``seconds_only`` drops them.
    """
    wall = utc_wall_clock(ts)
    if seconds_only:
        return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    return wall.cast("string")


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))
