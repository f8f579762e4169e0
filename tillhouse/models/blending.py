"""Blending of several simple estimates of one quantity into a more accurate ensemble."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, zeroifnull


def blend_estimates(
    estimate_names: Sequence[str],
    target: str,
    training_df: DataFrame,
    scoring_df: DataFrame,
) -> Column:
    """Blend the estimates for ``scoring_df``, using non-negative weights fitted to ``target``.

    Sales growth in the training period is a poor predictor of the next period. The blend therefore
    only sets each row's share, and is rescaled to the total of the first estimate, the baseline.
    """
    estimates = [col(name).cast("double") for name in estimate_names]
    weights = _fit_weights(training_df, estimates, col(target).cast("double"))
    totals = np.array(
        scoring_df.agg(*(zeroifnull(F.sum(estimate)) for estimate in estimates)).first()
    )
    if weights @ totals <= 0:
        return estimates[0]
    # Round for reproducibility: the last digits depend on task completion order.
    weights = np.round(weights * totals[0] / (weights @ totals), 6)
    return sum(
        estimate * weight for estimate, weight in zip(estimates, weights.tolist())
    )


def _fit_weights(
    training_df: DataFrame, estimates: Sequence[Column], target: Column
) -> np.ndarray:
    """Fit non-negative least squares weights, aggregating the normal equations in one pass.

    Rows are weighted inversely to their magnitude so that the largest account doesn't dominate.
    """
    sample_weight = 1 / (1 + sum(estimates) / len(estimates))
    weighted_df = training_df.select(
        array(*estimates, target).alias("row"), sample_weight.alias("importance")
    )
    n_estimates = len(estimates)
    sums = weighted_df.selectExpr(
        *(
            f"nvl(sum(importance * row[{i}] * row[{j}]), 0)"
            for i in range(n_estimates)
            for j in range(n_estimates + 1)
        )
    ).first()
    equations = np.array(sums).reshape(n_estimates, n_estimates + 1)

    weights = np.zeros(n_estimates)
    active = list(range(n_estimates))
    while active:
        gram = equations[np.ix_(active, active)]
        solution = np.linalg.lstsq(gram, equations[active, -1], rcond=1e-10)[0]
        if solution.min() >= 0:
            weights[active] = solution
            break
        del active[solution.argmin()]
    return weights
