"""Column expressions shared by scoring, training and evaluation.

All are built from Spark's own functions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
LN2 = math.log(2.0)

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent. Matches "1", "0.25", "-3.5",
# ".5", "2.", "1e-05"; rejects "nan", "inf", "1e", "" and "abc".
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER = r"[+-]?[0-9]+"
NON_NEGATIVE_INTEGER = r"[0-9]+"


def sigmoid(z: Column) -> Column:
    """p = 1 / (1 + e^-z); exactly 0 or 1 for very large |z|, never null."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss_nats(z: Column, y: Column) -> Column:
    """Per-example log loss in nats in a form that never overflows.

    max(z, 0) - y*z + ln(1 + e^-|z|) equals -y ln p - (1-y) ln(1-p) for
    p = sigmoid(z) and stays finite for any finite margin; soft labels
    count at their value.
    """
    return F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))


def neg_log2(v: Column) -> Column:
    """-log2(v), with +Infinity where v is 0 (Spark's log2(0) is NULL)."""
    return F.when(v <= 0.0, F.lit(INF)).otherwise(-F.log2(v))


def log_loss_bits_term(p: Column, y: Column) -> Column:
    """Per-pair log loss in bits of probability p against label y.

    The y term is dropped when y is within 1e-6 of 0 and the (1-y) term
    when y is within 1e-6 of 1, so a confident right answer never costs
    0 * infinity. A wrong p of exactly 0 or 1 gives +Infinity.
    """
    neg_term = (F.lit(1.0) - y) * neg_log2(F.lit(1.0) - p)
    pos_term = y * neg_log2(p)
    return (
        F.when(y < 1e-6, neg_term)
        .when(F.lit(1.0) - y < 1e-6, pos_term)
        .otherwise(pos_term + neg_term)
    )


def entropy_bits(mean: Column) -> Column:
    """Entropy in bits of a base rate; 0 when the rate is 0 or 1."""
    inner = -(mean * F.log2(mean) + (F.lit(1.0) - mean) * F.log2(F.lit(1.0) - mean))
    return F.when((mean <= 0.0) | (mean >= 1.0), F.lit(0.0)).otherwise(inner)


def is_finite(x: Column) -> Column:
    """True for a double that is neither infinite nor NaN."""
    return F.abs(x) < F.lit(INF)
