"""Regression metrics as aggregate expressions, so all can be computed in a single pass for any grouping."""


def regression_metrics(actual: str, predicted: str) -> dict[str, str]:
    """Return aggregates for `n`, `bias`, `mse`, `rmse`, `mae` and `r2` over rows where neither value is null.

    If all labels are equal, `r2` is 1 for a perfect fit and 0 otherwise.
    """
    error = f"({predicted} - {actual})"
    label = f"IF({predicted} IS NULL, NULL, {actual})"
    mse = f"avg({error} * {error})"
    r2 = f"1 - try_divide({mse}, var_pop({label}))"
    return {
        "n": f"count({error})",
        "bias": f"avg({error})",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({error}))",
        "r2": f"IF(min({label}) = max({label}), IF({mse} = 0, 1D, 0D), {r2})",
    }


def deterministic_sum(value: str) -> str:
    """Sum doubles so that the result doesn't depend on the order in which tasks add them.

    Integer and fractional parts are summed separately as integers, with fractions quantised to about 1e-12. A double
    represents integers exactly up to 2^53; beyond that the result is as accurate as a plain sum.
    """
    scale = f"{2**40}D"
    return f"(sum(rint({value})) + sum(rint(({value} - rint({value})) * {scale})) / {scale})"
