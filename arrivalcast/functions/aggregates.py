"""Aggregate expressions for means and regression metrics. Undefined results are null."""


def rounded_mean(total: str, count: str) -> str:
    """Compute an integer mean from a sum and a count, rounding halves away from zero."""
    return f"CAST(round(try_divide({total}, {count})) AS int)"


def bias(prediction: str, label: str) -> str:
    """Compute the mean signed error (prediction minus label)."""
    return f"avg(double({prediction}) - {label})"


def mean_squared_error(prediction: str, label: str) -> str:
    """Compute the mean squared error between prediction and label."""
    return f"avg(pow(double({prediction}) - {label}, 2))"


def rmse(prediction: str, label: str) -> str:
    """Compute the root mean squared error, in the label's units."""
    return f"sqrt({mean_squared_error(prediction, label)})"


def r_squared(prediction: str, label: str) -> str:
    """Compute the fraction of label variance explained by the predictions, or null for a constant label."""
    unexplained_ratio = (
        f"try_divide({mean_squared_error(prediction, label)}, var_pop({label}))"
    )
    return f"CASE WHEN min({label}) < max({label}) THEN 1 - {unexplained_ratio} END"
