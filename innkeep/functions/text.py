"""Text keys for comparisons that ignore case, accents or spelling variants.

Keys are plain strings built with JVM-side functions (``lower``,
``translate``, ``replace``, ``rtrim``), so grouping, sorting and joining on
them stay in whole-stage code generation and compare byte for byte.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, built from Unicode data.

    Every character of the Latin-1 Supplement, Latin Extended-A/B and Latin
    Extended Additional blocks whose canonical decomposition is a base
    letter followed by combining marks maps to that base letter; combining
    marks themselves (U+0300-U+036F) are deleted.
    """
    src, dst = [], []
    ranges = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for cp in ranges:
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) > 1 and not unicodedata.combining(dec[0]) and all(
            unicodedata.combining(c) for c in dec[1:]
        ):
            src.append(ch)
            dst.append(dec[0])
    marks = [chr(cp) for cp in range(0x0300, 0x0370)]
    return "".join(src) + "".join(marks), "".join(dst)


_ACCENTED, _BASE = _accent_table()

# German phone-book spellings: umlauts and sharp s written out.
# The umlauts come as one character or with a combining mark.
PHONEBOOK_REPLACEMENTS = [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"),
                          ("a\u0308", "ae"), ("o\u0308", "oe"), ("u\u0308", "ue")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c) -> Column:
    return F.translate(_col(c), _ACCENTED, _BASE)


def ci_key(c) -> Column:
    """Key equal for texts that differ only in case, accents or trailing blanks.

    Leading blanks count, and the sharp s stays a letter of its own (it is
    not expanded to ``ss``).  NULL stays NULL.
    """
    return F.rtrim(strip_accents(F.lower(_col(c))))


def phonebook_key(c) -> Column:
    """German phone-book key: lower-case, umlauts and sharp s written out,
    then compared like ``ci_key`` (so Müller, Mueller and MUELLER agree)."""
    x = F.lower(_col(c))
    for a, b in PHONEBOOK_REPLACEMENTS:
        x = F.replace(x, F.lit(a), F.lit(b))
    return ci_key(x)


def full_name(first="first_name", last="last_name") -> Column:
    """``first last`` with one blank; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
