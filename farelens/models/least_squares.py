"""Linear least squares for a small number of features, solved from an aggregated covariance matrix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame, target: str, features: Sequence[str], weight: str = "1D"
) -> Column:
    """Regress ``target`` on ``features`` (all SQL expressions) with an intercept and return the fitted values.

    Features may be constant or collinear: the fitted values are unique even when the coefficients are not.
    Scans the input twice, so that the features are centred before they are multiplied.
    """
    terms = [*features, target]
    means = df.selectExpr(
        *(f"try_divide(sum({weight} * ({term})), sum({weight}))" for term in terms)
    ).first()
    if means[-1] is None:
        return F.lit(None).cast("double")
    centred = [f"(({term}) - {mean!r}D)" for term, mean in zip(terms, means)]
    row_idx, col_idx = np.triu_indices(len(terms))
    covariance_exprs = (
        f"sum({weight} * {centred[i]} * {centred[j]}) / sum({weight})"
        for i, j in zip(row_idx, col_idx)
    )
    covariance = np.zeros((len(terms), len(terms)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = df.selectExpr(
        *covariance_exprs
    ).first()
    coefficients = np.linalg.lstsq(
        covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-12
    )[0]
    return F.expr(
        " + ".join(
            [
                f"{means[-1]!r}D",
                *(f"{float(b)!r}D * {x}" for b, x in zip(coefficients, centred)),
            ]
        )
    )
