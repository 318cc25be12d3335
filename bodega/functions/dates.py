"""Calendar attributes of dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, used by the sales date dimension.
SPANISH_MONTHS: tuple[str, ...] = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
    "Septiembre", "Octubre", "Noviembre", "Diciembre",
)


def month_name(date: Column, names: tuple[str, ...] = SPANISH_MONTHS) -> Column:
    """Month name from a literal list (locale-independent)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(date))


def date_key(date: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")
