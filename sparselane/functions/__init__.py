"""Column expressions used across the library."""

from sparselane.functions.numeric import (
    DECIMAL,
    INF,
    LN2,
    entropy_bits,
    is_finite,
    log_loss_bits_term,
    log_loss_nats,
    neg_log2,
    sigmoid,
)

__all__ = [
    "DECIMAL",
    "INF",
    "LN2",
    "entropy_bits",
    "is_finite",
    "log_loss_bits_term",
    "log_loss_nats",
    "neg_log2",
    "sigmoid",
]
