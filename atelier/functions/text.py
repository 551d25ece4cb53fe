"""String helpers: normalisation, slugs, excerpts, form values and order ids.

Everything here is a column expression over built-in functions, so it runs
inside whole-stage codegen with no Python round trip.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_PREFIX = "ALOI"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind, not only spaces."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def norm_key(c: str | Column) -> Column:
    """Trimmed, lower-cased form used to match sizes, emails and codes."""
    return F.lower(strip_ws(c))


def collapse_ws(c: str | Column) -> Column:
    """Lower-case, trim and turn every run of white space into one space."""
    return F.regexp_replace(F.lower(strip_ws(c)), r"\s+", " ")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters with marks and the letter left after dropping them.

    Built from Unicode decomposition over the Latin blocks, so it equals
    decomposing and dropping the combining marks for every Latin letter.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1 and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(c: str | Column) -> Column:
    """Drop the accents of Latin letters; other characters are left as they are."""
    src, dst = _accent_table()
    return F.translate(col_(c), src, dst)


def _slug(c: str | Column, keep: str) -> Column:
    s = F.regexp_replace(fold_accents(c), r"[\s\p{Z}\x{FEFF}]", " ")
    # Letters without a decomposition that still have a plain spelling.
    s = F.replace(s, F.lit("ß"), F.lit("ss"))
    s = F.translate(s, "ø", "o")
    s = F.replace(s, F.lit("æ"), F.lit("ae"))
    s = F.replace(s, F.lit("&"), F.lit(" and "))
    s = F.translate(s, "-", " ")
    s = F.regexp_replace(s, rf"[^A-Za-z0-9\s{keep}]", "")
    s = strip_ws(s)
    s = F.regexp_replace(s, r"\s+", "-")
    return F.lower(s)


def strict_slug(c: str | Column) -> Column:
    """Strict lower-case slug: Latin letters, digits and single hyphens only."""
    return _slug(c, "")


# Punctuation a non-strict slug keeps, besides letters and digits.
LOOSE_SLUG_KEEP = "$*_+~.()'\"!:@"


def loose_slug(c: str | Column) -> Column:
    """Non-strict slug that also keeps the characters of LOOSE_SLUG_KEEP."""
    keep = "".join("\\" + ch for ch in LOOSE_SLUG_KEEP)
    return _slug(c, keep)


def excerpt_chars(c: str | Column, chars: int = 20) -> Column:
    """The first characters of a text followed by an ellipsis, always added."""
    return F.concat(F.substring(col_(c), 1, chars), F.lit("..."))


def excerpt_words(c: str | Column, words: int = 40) -> Column:
    """The first tokens split on single spaces, rejoined, then an ellipsis."""
    return F.concat(F.substring_index(col_(c), " ", words), F.lit("..."))


def form_quantity(c: str | Column, low: int = 1, high: int = 10) -> Column:
    """Quantity typed in a form: an integer clamped to low..high, anything else low."""
    t = strip_ws(c)
    n = F.when(t.rlike(r"^[+-]?[0-9]{1,30}$"), t.try_cast("decimal(38,0)"))
    clamped = F.when(n.isNotNull(), F.least(F.greatest(n, F.lit(low)), F.lit(high)))
    big = F.when(t.rlike(r"^\+?[0-9]{31,}$"), F.lit(high)).when(t.rlike(r"^-[0-9]{31,}$"), F.lit(low))
    return F.coalesce(clamped, big, F.lit(low)).cast("int")


def order_number(order_id: str | Column) -> Column:
    """The number after the order prefix, compared as a number; null if none."""
    oid = col_(order_id)
    digits = F.substring(oid, len(ORDER_PREFIX) + 1, 1 << 20)
    return F.when(
        oid.startswith(ORDER_PREFIX) & digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint")
    )


def format_order_id(number: str | Column) -> Column:
    """Order id for a number, zero-padded to at least six digits, never truncated."""
    return F.format_string(f"{ORDER_PREFIX}%06d", col_(number))
