"""Linear contrasts of the race by party-type coefficients, and scenario predictions.

With the base cell a Black seller and an iBuyer buyer, W is the White
coefficient, P and I the personal and institutional party types, and WP and
WI their interactions with White. Every contrast is c'b with standard error
sqrt(c'Vc); a contrast that needs a missing or aliased term is null as a
whole, never a partial sum.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.models.design import Design, ModelSpec
from tractlens.models.linear import LinearFit

PERSONAL = "Non-iBuyer (Personal)"
INSTITUTIONAL = "Non-iBuyer (Institutional)"

# contrast -> weights on (W, P, I, WP, WI)
GAP_CONTRASTS = {
    "gap_ibuyer": {"W": 1},
    "gap_personal": {"W": 1, "WP": 1},
    "gap_institutional": {"W": 1, "WI": 1},
    "gap_diff_personal_ibuyer": {"WP": 1},
    "gap_diff_institutional_ibuyer": {"WI": 1},
}
DISCOUNT_CONTRASTS = {
    "personal_vs_ibuyer_black": {"P": 1},
    "personal_vs_ibuyer_white": {"P": 1, "WP": 1},
    "personal_vs_institutional_black": {"P": 1, "I": -1},
    "personal_vs_institutional_white": {"P": 1, "WP": 1, "I": -1, "WI": -1},
}
CELL_CONTRASTS = {
    "black_to_ibuyer": {},
    "white_to_ibuyer": {"W": 1},
    "black_to_personal": {"P": 1},
    "white_to_personal": {"W": 1, "P": 1, "WP": 1},
    "black_to_institutional": {"I": 1},
    "white_to_institutional": {"W": 1, "I": 1, "WI": 1},
}


def symbol_terms(spec: ModelSpec) -> dict[str, str]:
    r, t = spec.race_col, spec.type_col
    return {
        "W": f"{r}=White",
        "P": f"{t}={PERSONAL}",
        "I": f"{t}={INSTITUTIONAL}",
        "WP": f"{r}=White:{t}={PERSONAL}",
        "WI": f"{r}=White:{t}={INSTITUTIONAL}",
    }


def contrast_rows(fit: LinearFit, spec: ModelSpec, contrasts: dict[str, dict[str, int]]) -> list[tuple]:
    """(name, estimate, std_error) per contrast."""
    names = symbol_terms(spec)
    out = []
    for name, weights in contrasts.items():
        c = np.zeros(len(fit.terms))
        ok = True
        for sym, wgt in weights.items():
            term = names[sym]
            if term not in fit.terms or np.isnan(fit.estimate[fit.terms.index(term)]):
                ok = False
                break
            c[fit.terms.index(term)] = wgt
        if not ok:
            out.append((name, None, None))
            continue
        used = np.flatnonzero(c)
        if len(used) == 0:
            out.append((name, 0.0, 0.0))
            continue
        est = float(c[used] @ fit.estimate[used])
        var = float(c[used] @ fit.cov[np.ix_(used, used)] @ c[used])
        out.append((name, est, float(np.sqrt(max(var, 0.0)))))
    return out


def contrast_frame(spark: SparkSession, rows: list[tuple], key: str = "contrast") -> DataFrame:
    return spark.createDataFrame(rows, f"{key} string, estimate double, std_error double")


def predict(scenarios: DataFrame, design: Design, fit: LinearFit) -> DataFrame:
    """Add ``predicted`` = x'b for scenario rows encoded like the model frame.

    A level the fit never saw has no term and contributes nothing; a used term
    whose coefficient is missing makes the prediction null.
    """
    coef = F.array(*[F.lit(None).cast("double") if np.isnan(b) else F.lit(float(b)) for b in fit.estimate])
    x = design.encode()
    prod = F.zip_with(x, coef, lambda xi, bi: F.when(xi == 0, F.lit(0.0)).otherwise(xi * bi))
    return scenarios.withColumn("predicted", F.aggregate(prod, F.lit(0.0), lambda acc, v: acc + v))
