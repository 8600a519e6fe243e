"""Column expressions. Everything here stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is 32 lower-case hexadecimal characters and nothing else, not even a line end.
HEX_ID_PATTERN = r"^[0-9a-f]{32}\z"


def hex_id_ok(c: Column) -> Column:
    return F.coalesce(c.rlike(HEX_ID_PATTERN), F.lit(False))


def drop_empty_tokens(c: Column) -> Column:
    """Remove empty-string elements (left by splitting a bare '/'), keeping order and repeats."""
    return F.array_remove(c, "")


def ln_positive(c: Column) -> Column:
    """Natural log; NULL for zero, negative or NULL input (no log1p)."""
    return F.when(c > 0, F.ln(c.cast("double")))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def saturate(c: Column) -> Column:
    """x / (1 + x), which equals sigmoid(ln x) for x > 0 and is 0 at x = 0."""
    x = c.cast("double")
    return x / (F.lit(1.0) + x)


def fill_zero(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def rate_weighted(answered: Column, rows: Column) -> tuple[Column, Column]:
    """(answered / rows, answered / rows * ln(rows)), both NULL when nothing was answered."""
    rate = F.when(answered > 0, answered.cast("double") / rows.cast("double"))
    return rate, rate * F.ln(rows.cast("double"))
