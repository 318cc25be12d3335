"""Parsing of numbers and timestamps from free text, without Python UDFs.

Every parser returns NULL for text it does not accept; none of them raises
under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.functions.math import round_half_even
from bodega.functions.text import strip_text

# A signed plain numeral (``12``, ``-3.5``, ``.5``) or exponent numeral (``1e2``).
NUMERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER = r"^[+-]?\d+$"


def parse_number(col: Column) -> Column:
    """Double from a plain or exponent numeral with optional outer white space.

    Spark's own cast accepts forms such as ``12d``; the numeral guard refuses them.
    """
    s = strip_text(col)
    return F.when(s.rlike(NUMERAL), s.try_cast("double"))


def parse_int_text(col: Column) -> Column:
    """Integer from integer text or float text such as ``45.0``; fractions truncate."""
    return whole_number(parse_number(col))


def whole_number(d: Column) -> Column:
    """Integer part of a double; NULL when no integer column can hold it."""
    return F.when(F.abs(d) < F.lit(2147483648.0), d.cast("int"))


def parse_price(col: Column, scale: int = 2) -> Column:
    """Decimal-comma or decimal-point price: commas become points, then a numeral
    parses and is rounded half-even to ``scale`` places (``1.234,56`` is NULL)."""
    return price(parse_number(F.translate(col, ",", ".")), scale)


def price(d: Column, scale: int = 2) -> Column:
    """Double rounded half-even to a price; NULL when the column cannot hold it."""
    r = round_half_even(d, scale)
    return F.when(F.abs(r) < F.lit(1e8), r.try_cast(f"decimal(10,{scale})"))


# Date (and optional time) text in the layouts the flight export uses: year first or last.
_DATE_TIME = (
    r"^(?:\d{4}([-/])\d{1,2}\1\d{1,2}|\d{1,2}([-/])\d{1,2}\2\d{4})"
    r"(?: +\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?: *[AP]M)?)?$"
)


# Intermediate values of the timestamp parser, grouped by the projection that
# computes them; each group reads only values of earlier groups.
_TS_STAGES = (("s",), ("t",), ("pm", "parts"), ("a", "b", "c", "h", "mi", "sec"), ("result",))


def _timestamp_exprs(col: Column, ref) -> dict[str, Column]:
    """Expressions of the parser. ``ref(exprs, name)`` returns how a later
    expression refers to an earlier value: a column of an earlier projection
    (staged form) or the expression itself (inline form)."""
    e: dict[str, Column] = {}
    e["s"] = F.upper(strip_text(col))
    s = ref(e, "s")
    e["t"] = F.when(s.rlike(_DATE_TIME), s)
    t = ref(e, "t")
    e["pm"] = F.when(t.endswith("PM"), F.lit(12)).when(t.endswith("AM"), F.lit(0))
    # Letters go and every separator becomes one space: splitting at a plain space compiles no pattern.
    spaced = F.rtrim(F.translate(t, "-/:APM", "   "))
    e["parts"] = F.split(F.when(t.contains("  "), F.regexp_replace(spaced, " +", " ")).otherwise(spaced), " ", -1)
    parts, pm = ref(e, "parts"), ref(e, "pm")
    n = F.size(parts)

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    hour = F.when(n >= 5, part(4)).otherwise(F.lit(0))
    e["a"], e["b"], e["c"] = part(1), part(2), part(3)
    # 12-hour clock: 1..12 only; 12 AM is midnight and 12 PM is noon.
    e["h"] = F.when(pm.isNull(), hour).when((hour >= 1) & (hour <= 12) & (n >= 5), (hour % 12) + pm)
    e["mi"] = F.when(n >= 5, part(5)).otherwise(F.lit(0))
    e["sec"] = F.when(n >= 6, F.try_element_at(parts, F.lit(6)).try_cast("decimal(8,6)")).otherwise(
        F.lit(0).cast("decimal(8,6)")
    )
    a, b, c = ref(e, "a"), ref(e, "b"), ref(e, "c")
    h, mi, sec = ref(e, "h"), ref(e, "mi"), ref(e, "sec")

    def build(y: Column, m: Column, d: Column) -> Column:
        # An impossible month is ruled out first: it would cost an exception for each row.
        return F.when(m <= 12, F.try_make_timestamp_ntz(y, m, d, h, mi, sec))

    year_first = F.length(F.try_element_at(parts, F.lit(1))) == 4
    e["result"] = (
        F.when(year_first, build(a, b, c)).otherwise(F.coalesce(build(c, b, a), build(c, a, b))).cast("timestamp_ntz")
    )
    return e


def parse_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse text columns in place into ``timestamp_ntz``: year first, else day
    first, else month first; ``/`` or ``-`` between date parts, optional
    ``HH:mm``, seconds and AM/PM. Anything else, or an impossible date such as
    31/02, is NULL.

    Values are assembled with ``try_make_timestamp_ntz``, so the session time
    zone never shifts a wall-clock time (no daylight-saving gaps), and only
    one shape test runs per value instead of one parse per candidate layout.
    The parse runs as a few projections, each computing its values once per
    row (inlining them would repeat work and overflow generated-code limits).
    """
    prefixes = {c: f"__ts{i}_" for i, c in enumerate(cols)}
    exprs = {c: _timestamp_exprs(F.col(c), lambda e, name, p=prefixes[c]: F.col(p + name)) for c in cols}
    out = df
    for stage in _TS_STAGES:
        if stage == ("result",):
            out = out.withColumns({c: exprs[c]["result"] for c in cols})
        else:
            out = out.withColumns({prefixes[c] + name: exprs[c][name] for c in cols for name in stage})
    return out.drop(*[x for x in out.columns if x.startswith("__ts")])


def parse_timestamp(col: Column) -> Column:
    """Single-column form of :func:`parse_timestamps`, for narrow projections
    and tests; wide tables should use :func:`parse_timestamps`."""
    return _timestamp_exprs(col, lambda e, name: e[name])["result"]


def parse_strict_int(col: Column) -> Column:
    """Integer from digits only (optional sign); NULL for ``3.5``, ``dos`` or overflow."""
    return F.when(col.rlike(INTEGER), col.try_cast("int"))


def parse_strict_decimal(col: Column, decimal_sep: str = ".", places: int = 2) -> Column:
    """decimal(10,places) from text with at most ``places`` fractional digits
    and the given decimal separator; NULL when it does not fit."""
    sep = "\\." if decimal_sep == "." else decimal_sep
    pattern = rf"^[+-]?\d+({sep}\d{{1,{places}}})?$"
    text = col if decimal_sep == "." else F.translate(col, decimal_sep, ".")
    return F.when(col.rlike(pattern), text.try_cast(f"decimal(10,{places})"))
