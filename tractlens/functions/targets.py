"""Model responses and their inverses.

Prices are modelled on several scales: the price itself, its natural log and
its 2nd to 5th roots; resale profit and its log. Undefined values (log of a
non-positive value, root of a negative one, a null input) are null, never NaN
or infinity, so they drop out of fits as missing data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOTS = (2, 3, 4, 5)

# The eight responses of a sale: target name -> (source column, kind, parameter)
RESPONSES = {
    "sp": ("sale_price", "identity", None),
    "log_sp": ("sale_price", "log", None),
    **{f"sp_root{k}": ("sale_price", "root", k) for k in ROOTS},
    "profit": ("profit", "identity", None),
    "log_profit": ("profit", "log", None),
}
# Every response a model may fit, including the binary outcome of the resale model
# (1.0 when the end buyer is an institution), which only resale rows carry.
TARGETS = {
    **RESPONSES,
    "sold_to_institutional": ("sold_to_institutional", "identity", None),
}


def forward(col: str | Column, kind: str, k: int | None = None) -> Column:
    """Value on the model scale."""
    c = F.col(col) if isinstance(col, str) else col
    if kind == "identity":
        return c.cast("double")
    if kind == "log":
        return F.when(c > 0, F.log(c))
    if kind == "root":
        return F.when(c >= 0, F.pow(c, F.lit(1.0 / k)))
    raise ValueError(f"unknown transform {kind!r}")


def inverse(col: str | Column, kind: str, k: int | None = None) -> Column:
    """Back to dollars without bias correction; an even power turns a negative value positive."""
    c = F.col(col) if isinstance(col, str) else col
    if kind == "identity":
        return c.cast("double")
    if kind == "log":
        return F.exp(c)
    if kind == "root":
        return F.pow(c, F.lit(float(k)))
    raise ValueError(f"unknown transform {kind!r}")


def target(name: str) -> Column:
    source, kind, k = TARGETS[name]
    return forward(source, kind, k)


def target_inverse(name: str, col: str | Column) -> Column:
    _, kind, k = TARGETS[name]
    return inverse(col, kind, k)


def inverse_array(name: str):
    """NumPy version of :func:`target_inverse`, for values computed inside tasks."""
    import numpy as np

    _, kind, k = TARGETS[name]
    if kind == "identity":
        return lambda v: v
    if kind == "log":
        return np.exp
    return lambda v: np.power(v, float(k))
