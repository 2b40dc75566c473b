"""Ordinary least squares regression in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from siftwork.models.moments import compute_moments
from siftwork.sources.tables import create_small_dataframe

# Predictors whose correlation matrix has a smaller eigenvalue are collinear up to floating-point error.
_MIN_EIGENVALUE = 1e-11


def fit_linear(
    df: DataFrame, response_col: str, predictor_cols: Sequence[str], count: str
) -> DataFrame:
    """Return the ``coefficient`` of "intercept" and of each ``predictor``, with the row count and ``r_squared``.

    Only complete rows are used. If the fit is not unique the coefficients are null, whereas MLlib would silently
    return one of the many solutions. ``r_squared`` is also null for a constant response.
    """
    moments = compute_moments(df, [*predictor_cols, response_col])
    predictor_corr = moments.correlation[:-1, :-1]
    response_corr = moments.correlation[:-1, -1]
    coefficients, r_squared = [None] * (len(predictor_cols) + 1), None
    if np.linalg.eigvalsh(predictor_corr)[0] > _MIN_EIGENVALUE:
        standardised_slopes = np.linalg.solve(predictor_corr, response_corr)
        slopes = standardised_slopes * moments.deviations[-1] / moments.deviations[:-1]
        coefficients = [moments.means[-1] - slopes @ moments.means[:-1], *slopes]
        r_squared = (
            min(standardised_slopes @ response_corr, 1.0)
            if moments.deviations[-1]
            else None
        )
    rows = [
        (name, value, moments.count, r_squared)
        for name, value in zip(["intercept", *predictor_cols], coefficients)
    ]
    schema = f"predictor string, coefficient double, {count} bigint, r_squared double"
    return create_small_dataframe(df.sparkSession, rows, schema)
