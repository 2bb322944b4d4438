"""Splitting and trimming extract and result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The start of the extract header; a line holding it is a header line.
HEADER_MARKER = "COMMUNITY AREA NAME,CENSUS BLOCK,BUILDING TYPE"

# One field followed by its comma: runs of quoted text or of characters other than
# comma and quote. Possessive quantifiers keep the scan linear in the line length.
QUOTED_FIELD = r'((?:"[^"]*+"|[^,"]++)*+),'


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, control characters) at both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def count_char(c: Column | str, ch: str) -> Column:
    """Number of occurrences of one character."""
    c = _col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def split_every_comma(c: Column | str) -> Column:
    """Split at every comma and drop all trailing empty fields.

    A blank line gives one empty field and a line of only commas gives none.
    """
    line = _col(c)
    stripped = F.rtrim(line, F.lit(","))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), _empty())
        .otherwise(F.split(stripped, ",", -1))
    )


def quoted_field_split(c: Column | str) -> Column:
    """Split at commas outside double quotes, keeping the quotes, dropping trailing empties.

    The caller rejects lines with an odd number of quotes first; for the rest, a
    comma is outside quotes exactly when an even number of quotes follows it.
    """
    line = _col(c)
    stripped = F.rtrim(line, F.lit(","))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), _empty())
        .otherwise(F.regexp_extract_all(F.concat(stripped, F.lit(",")), F.lit(QUOTED_FIELD), 1))
    )
