"""String helpers with Python-like semantics, written as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() removes it: ASCII controls and separators
# plus the Unicode space characters. Written out so every engine agrees.
WS_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_OUTER_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(col, _OUTER_WS, "")


def clean_key(col: Column) -> Column:
    """Lower-case (Unicode) and strip outer white space."""
    return strip_ws(F.lower(col))


def title_case(col: Column) -> Column:
    """Upper-case a letter when it is first or follows a non-letter; lower-case the others.

    ``initcap`` only capitalises after spaces, so ``a-b`` would stay ``A-b``;
    here the text is split into runs of letters and non-letters instead.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r),
    )
    return F.when(col.isNull(), None).otherwise(F.array_join(cased, ""))


def capitalize(col: Column) -> Column:
    """First character upper-case, the rest lower-case (Python's str.capitalize)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def nonblank(col: Column) -> Column:
    """True when the text is not null and not empty."""
    return col.isNotNull() & (F.length(col) > 0)
