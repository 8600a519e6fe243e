"""Column expressions shared by the operators (all built-in Spark functions)."""

from askroute.functions.columns import (
    drop_empty_tokens,
    fill_zero,
    hex_id_ok,
    ln_positive,
    rate_weighted,
    saturate,
    sigmoid,
)

__all__ = [
    "drop_empty_tokens",
    "fill_zero",
    "hex_id_ok",
    "ln_positive",
    "rate_weighted",
    "saturate",
    "sigmoid",
]
