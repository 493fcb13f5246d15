"""A regression model that predicts a statement's elapsed time from its work counters."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, isnotnull, lit, log1p

from keelworks.layouts import TableSpec
from keelworks.operators.literals import create_literal_df

WORK_COUNTERS = ("executions", "buffer_gets", "disk_reads", "rows_processed")
COST_MODEL = TableSpec({name: "double" for name in ("intercept", *WORK_COUNTERS)})

_COLLINEARITY_TOLERANCE = 1e-12


def filter_valid_readings(stats: DataFrame) -> DataFrame:
    """Keep readings that have a timestamp and whose counters and elapsed time are non-null and non-negative."""
    valid = stats.filter(isnotnull("last_active_time"))
    for name in (*WORK_COUNTERS, "elapsed_time"):
        valid = valid.filter(col(name) >= 0)
    return valid


def fit_cost_model(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``ln(1 + elapsed_time)`` on ``ln(1 + counter)``.

    Returns one row of coefficients, or no rows for empty input. A single aggregation reduces the
    readings to their means and covariances, twenty values in total. Constant and collinear counters
    are safe because the minimum-norm solution is used.
    """
    log_columns = [log1p(name) for name in (*WORK_COUNTERS, "elapsed_time")]
    index_pairs = list(combinations_with_replacement(range(len(log_columns)), 2))
    means, covariances = readings.agg(
        array(*[avg(log_column) for log_column in log_columns]),
        array(*[covar_pop(log_columns[i], log_columns[j]) for i, j in index_pairs]),
    ).first()
    if means[0] is None:
        return create_literal_df(readings.sparkSession, [], COST_MODEL)
    cov_matrix = np.empty((len(log_columns), len(log_columns)))
    for (i, j), covariance in zip(index_pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    weights = np.linalg.lstsq(
        cov_matrix[:-1, :-1], cov_matrix[:-1, -1], rcond=_COLLINEARITY_TOLERANCE
    )[0]
    intercept = means[-1] - weights @ means[:-1]
    return create_literal_df(readings.sparkSession, [(intercept, *weights)], COST_MODEL)


def predict_cost(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_log``, the expected ``ln(1 + elapsed_time)``; null if the model is empty."""
    weights = model.first()
    if weights is None:
        return readings.withColumn("predicted_log", lit(None).cast("double"))
    weighted_terms = [log1p(name) * weights[name] for name in WORK_COUNTERS]
    return readings.withColumn(
        "predicted_log", sum(weighted_terms, lit(weights["intercept"]))
    )
