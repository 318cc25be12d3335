"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the flight CSV reader treats as missing (the pandas default
# NA token list): empty, #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN, -NaN, -nan,
# 1.#IND, 1.#QNAN, <NA>, N/A, NA, NULL, NaN, None, n/a, nan, null.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Gender spellings recoded by the normalized-model cleaning.
GENDER_MAP: dict[str, str] = {
    "Masculino": "M", "masculino": "M", "m": "M",
    "Femenino": "F", "femenino": "F", "f": "F",
    "x": "X",
}

# The booking-star cleaning also folds the non-binary spellings into NB.
GENDER_MAP_STAR: dict[str, str] = {
    **GENDER_MAP,
    "NoBinario": "NB", "nobinario": "NB", "nb": "NB",
}

# All white space of Unicode: ASCII controls, the space, no-break, wide and other spaces, line ends.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def null_tokens(col: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """NULL when the whole field equals one of ``tokens``; otherwise unchanged."""
    # Most fields are longer than any token, which is cheaper to see than that they equal none.
    longest = max((len(t.encode()) for t in tokens), default=0)
    return F.when((F.octet_length(col) > longest) | ~col.isin(*tokens), col)


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def strip_or_null(col: Column) -> Column:
    """Strip outer white space; an empty result becomes NULL."""
    s = strip_text(col)
    return F.when(s != "", s)


def normalize_code(col: Column) -> Column:
    """Strip and upper-case an airline or airport code."""
    return F.upper(strip_text(col))


def recode(col: Column, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive replacement; unmapped values and NULL pass through."""
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.when(col.isin(*mapping.keys()), F.element_at(lookup, col)).otherwise(col)


def route_label(origin: Column, destination: Column) -> Column:
    """``origin -> destination``; NULL when either side is NULL."""
    return F.concat(origin, F.lit(" -> "), destination)
