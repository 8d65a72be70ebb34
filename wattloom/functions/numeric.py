"""Numeric SQL expressions that treat null and non-finite values alike."""

EPSILON = 1e-7

_INFINITY = "double('inf')"


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < {_INFINITY})"


def is_infinite(value: str) -> str:
    """Check whether the value is positive or negative infinity."""
    return f"(abs({value}) = {_INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def count_finite(values: str) -> str:
    """Count the finite elements in an array. SQL lambdas are slow, so all-finite arrays take a fast path.

    The check needs two passes: ``array_contains`` detects -inf and nulls, and ``array_max`` detects NaN and +inf.
    """
    all_finite = f"array_contains({values}, float('-inf')) <=> false AND {is_finite(f'array_max({values})')}"
    return f"if({all_finite}, size({values}), size(filter({values}, value -> {is_finite('value')})))"


def to_tenths_of_degree(degrees: str) -> str:
    """Round a coordinate to integer tenths of a degree (half to even), so noisy values match as join keys."""
    return f"try_cast(rint({degrees} * 10) AS int)"


def null_safe_midpoint(left: str, right: str) -> str:
    """Return the mean of two values, or the non-null one if the other is null."""
    return f"coalesce(({left} + {right}) / 2, {left}, {right})"


def error_metrics(error: str) -> dict[str, str]:
    """Return aggregate expressions for bias (mean error), MAE and RMSE."""
    return {
        "bias": f"avg({error})",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg(({error}) * ({error})))",
    }
