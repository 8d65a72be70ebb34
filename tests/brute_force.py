"""Brute-force pandas reference implementations for results that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from tests.support import run_sql
from wattloom.queries.statements import load_statements

GROUP_KEYS = ["is_business", "is_consumption", "month", "weekday", "hour"]
EPSILON = 1e-7


def query_to_pandas(name: str, folder: str) -> pd.DataFrame:
    """Run a named SQL statement and return the result as a pandas DataFrame."""
    return run_sql(load_statements()[name], folder).to_pandas()


def _design_terms(reading) -> list[str]:
    return [
        "intercept",
        f"county_{reading.county}",
        f"product_type_{reading.product_type}",
    ]


def fit_baseline(readings: pd.DataFrame, label: str) -> pd.DataFrame:
    """Fit each group's coefficients using the pseudo-inverse of its full design matrix."""
    records = []
    for group, rows in readings[readings[label] > -EPSILON].groupby(GROUP_KEYS):
        terms_per_row = [
            _design_terms(reading)
            for reading in rows[["county", "product_type"]].itertuples()
        ]
        terms = sorted({term for row_terms in terms_per_row for term in row_terms})
        design = np.array(
            [[term in row_terms for term in terms] for row_terms in terms_per_row],
            float,
        )
        values = rows[label].to_numpy()
        coefficients = np.linalg.pinv(design, rcond=1e-10) @ np.log(values + EPSILON)
        fitted = design @ coefficients
        is_exact = np.abs(np.log(values + EPSILON) - fitted).max() <= 1e-6
        residual_std = (
            np.nan
            if len(rows) == 1
            else 0.0 if is_exact else np.std(values - np.exp(fitted), ddof=1)
        )
        records += [
            (*group, term, value, len(rows), residual_std)
            for term, value in zip(terms, coefficients)
        ]
    return pd.DataFrame(
        records, columns=[*GROUP_KEYS, "term", "coefficient", "n_rows", "residual_std"]
    )


def standardize(
    readings: pd.DataFrame, fit: pd.DataFrame, label: str, in_sample: bool
) -> pd.DataFrame:
    """Return the readings with ``baseline``, ``scale`` and ``standardized`` columns added."""
    coefficients = fit.set_index([*GROUP_KEYS, "term"]).coefficient.to_dict()
    rows = readings.merge(
        fit[[*GROUP_KEYS, "n_rows", "residual_std"]].drop_duplicates(), how="left"
    )
    log_baselines = [
        sum(
            coefficients.get((*(getattr(row, key) for key in GROUP_KEYS), term), 0)
            for term in _design_terms(row)
        )
        for row in rows.itertuples()
    ]
    rows["baseline"] = pd.Series(np.exp(log_baselines)).where(rows.n_rows.notna())
    rows["scale"] = rows.residual_std + EPSILON
    z_score = (rows[label] - rows.baseline + EPSILON) / rows.scale
    rows["standardized"] = z_score.mask(
        in_sample & (rows.residual_std == 0) & (rows[label] > -EPSILON), 0.0
    )
    return rows


def fill_from_neighbours(clean_df: pd.DataFrame, measures: list[str]) -> pd.DataFrame:
    """Impute missing values in each hourly grid with the mean of adjacent cells, iterating until nothing changes."""
    keys = ["data_block_id", "datetime", "latitude", "longitude"]
    rows = clean_df.sort_values(keys)[[*keys, *measures]]
    values = (
        rows[measures]
        .to_numpy()
        .reshape(-1, rows.latitude.nunique(), rows.longitude.nunique(), len(measures))
    )
    last_round = np.zeros(values.shape[:3], int)
    iteration = 0
    while True:
        iteration += 1
        padded = np.pad(
            values, [(0, 0), (1, 1), (1, 1), (0, 0)], constant_values=np.nan
        )
        neighbours = [
            padded[:, :-2, 1:-1],
            padded[:, 2:, 1:-1],
            padded[:, 1:-1, :-2],
            padded[:, 1:-1, 2:],
        ]
        means = np.ma.masked_invalid(neighbours).mean(0).filled(np.nan)
        fillable = np.isnan(values) & ~np.isnan(means)
        if not fillable.any():
            rows[measures] = values.reshape(len(rows), -1)
            return rows.assign(last_round=last_round.ravel())
        values = np.where(fillable, means, values)
        last_round[fillable.any(-1)] = iteration
