"""Card tag text: cleaning, shape checks and rendering of tag bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters stripped from both ends of a raw reader line: space, tab, CR, LF.
EDGE_WHITESPACE = " \t\r\n"
#: Four upper-case hex pairs joined by single spaces, nothing before or after.
TAG_PATTERN = r"^[0-9A-F]{2}( [0-9A-F]{2}){3}\z"


def clean_uid(uid: Column) -> Column:
    """Strip spaces, tabs, CR and LF from both ends; keep case and inner text."""
    return F.btrim(uid, F.lit(EDGE_WHITESPACE))


def is_well_formed(tag: Column) -> Column:
    """True when ``tag`` is exactly four upper-case hex pairs separated by spaces."""
    return F.coalesce(tag.rlike(TAG_PATTERN), F.lit(False))


def tag_to_int(tag: Column) -> Column:
    """The number that the bytes of a well-formed tag make; NULL for any other text."""
    number = F.conv(F.replace(tag, F.lit(" ")), 16, 10).cast("long")
    return F.when(is_well_formed(tag), number)


def tag_from_bytes(b: Column) -> Column:
    """Render binary tag bytes as zero-padded upper-case hex pairs separated by spaces."""
    return F.regexp_replace(F.hex(b), "(..)(?!$)", "$1 ")


def tag_from_int(n: Column, width: int = 4) -> Column:
    """Render an integer as ``width`` big-endian bytes, in reader text form."""
    hexed = F.lpad(F.upper(F.hex(n.cast("long"))), 2 * width, "0")
    pairs = [F.substring(hexed, 2 * (k - width), 2) for k in range(width)]
    return F.when(n.isNotNull(), F.concat_ws(" ", *pairs))
