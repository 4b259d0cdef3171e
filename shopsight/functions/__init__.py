"""Column expressions shared by the operators: key hashes, rounding and
the normal distribution.  All are built-in Spark SQL expressions, so they
stay inside whole-stage code generation."""

from shopsight.functions.columns import (
    key_hash,
    norm_cdf,
    norm_ppf,
    round_half_away,
)

__all__ = ["key_hash", "norm_cdf", "norm_ppf", "round_half_away"]
