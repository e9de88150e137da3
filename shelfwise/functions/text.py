"""Text comparison helpers.

The shop's database compares text case- and accent-insensitively and
ignores trailing spaces. Spark expresses that as the ICU collation
``UNICODE_CI_AI_RTRIM``; collated columns are used as join, group and sort
keys only, and the stored values are returned.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_COLLATION = "UNICODE_CI_AI_RTRIM"
NOPAD_COLLATION = "UNICODE_CI_AI"
WHITESPACE = " \t\n\r\x0b\x0c"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shop_key(c: Column | str) -> Column:
    """Comparison key ignoring case, accents and trailing spaces."""
    return F.collate(col_(c), SHOP_COLLATION)


def ci_ai_key(c: Column | str) -> Column:
    """Comparison key ignoring case and accents (white space counts)."""
    return F.collate(col_(c), NOPAD_COLLATION)


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """NULL or empty after trimming white space."""
    return F.coalesce(F.length(trim_ws(c)) == 0, F.lit(True))


def status_is(c: Column | str, value: str) -> Column:
    """Enum equality ignoring case and trailing spaces; NULL is false."""
    return F.coalesce(F.lower(F.rtrim(col_(c))) == value.lower(), F.lit(False))


def norm_action(c: Column | str) -> Column:
    return F.lower(trim_ws(c))


def contains_pattern(haystack: Column | str, term: str) -> Column:
    """Case- and accent-insensitive containment of a search term.

    ``%`` in the term matches any run of characters and ``_`` any single
    character, as in an unescaped SQL ``LIKE '%term%'`` search. Both sides
    are folded to lower-case base letters first; everything else in the
    term is matched literally.
    """
    parts = []
    for ch in _fold_text(term):
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return F.coalesce(fold(haystack).rlike("(?s)" + "".join(parts)), F.lit(False))


# Letters that stand for one or two base letters but don't decompose in Unicode.
_SPECIAL = {"ł": "l", "ø": "o", "đ": "d", "ħ": "h", "ı": "i", "æ": "ae", "œ": "oe", "ß": "ss"}
ACCENTS = "[\u0300-\u036f]"


def _decomposed() -> dict[str, str]:
    """Lower-case Latin letters with accents and their base letters, from the Unicode tables."""
    letters = [chr(c) for block in (range(0xC0, 0x250), range(0x1E00, 0x1F00)) for c in block]
    base = {c: unicodedata.normalize("NFD", c)[0] for c in letters if c == c.lower()}
    return {c: b for c, b in base.items() if b != c}


_BASE = _decomposed() | {c: b for c, b in _SPECIAL.items() if len(b) == 1}
_PAIRS = {c: b for c, b in _SPECIAL.items() if len(b) > 1}


def _fold_text(s: str) -> str:
    out = re.sub(ACCENTS, "", s.lower()).translate(str.maketrans(_BASE))
    for letter, base in _PAIRS.items():
        out = out.replace(letter, base)
    return out


def fold(c: Column | str) -> Column:
    """Lower-case, accent-stripped text for pattern matching."""
    folded = F.regexp_replace(F.lower(col_(c)), ACCENTS, "")
    folded = F.translate(folded, "".join(_BASE), "".join(_BASE.values()))
    for letter, base in _PAIRS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(base))
    return folded


def utc_instant(c: Column | str) -> Column:
    """A wall-clock UTC timestamp without zone as an instant, whatever the session's zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_(c))
    return F.timestamp_micros(micros)


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(instant)) / 86400).cast("int"))
