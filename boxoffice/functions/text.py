"""Text clean-up and comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters folded to their base letter when a comparison ignores accents.
ACCENTED = "áàäâãéèëêíìïîóòöôõúùüûñçÁÀÄÂÃÉÈËÊÍÌÏÎÓÒÖÔÕÚÙÜÛÑÇ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuuncAAAAAEEEEIIIIOOOOOUUUUNC"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space of any kind (Spark's trim only drops spaces)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"(?U)\s+", " ")


def upper_key(c) -> Column:
    """Case- and padding-insensitive key: trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def lower_key(c) -> Column:
    return F.lower(strip_ws(c))


def strip_accents(c) -> Column:
    """Fold precomposed accents and drop combining marks (decomposed accents)."""
    return F.regexp_replace(F.translate(col_(c), ACCENTED, UNACCENTED), r"\p{M}", "")


def fold_key(c) -> Column:
    """Key that ignores case, accents and surrounding white space."""
    return F.lower(strip_accents(strip_ws(c)))


def blank_to_null(c) -> Column:
    s = strip_ws(c)
    return F.when(s == "", F.lit(None)).otherwise(s)


def contains_literal(haystack: Column, needle: Column) -> Column:
    """Literal containment (no wildcard meaning for % or _); empty needles never match."""
    return (F.length(needle) > 0) & (F.instr(haystack, needle) > 0)


def safe_file_name(c) -> Column:
    """Every character outside letters, digits, '-' and '_' becomes '_'."""
    return F.regexp_replace(col_(c), r"[^\p{L}\p{N}_-]", "_")
