"""Generalised linear models that scan their training data once, regardless of its size.

Features have low cardinality, naturally or after rounding, so rows are pre-aggregated by feature values into a
count and a mean label. MLlib trains on these weighted groups, which yields the same coefficients as the raw
rows. The model is returned as a column expression, so scoring needs no UDF and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log

from spokehouse.sources.scratch import checkpoint, prepare_lookup_table

_INVERSE_LINKS = {
    "gaussian": "{}",
    "poisson": "exp({})",
    "binomial": "1 / (1 + exp(-({})))",
}

# L2 regularisation keeps the coefficients finite when features are collinear or perfectly separate the labels.
_RIDGE = 1e-5


def fit_linear(
    df: DataFrame,
    label: str,
    input_cols: Sequence[str],
    terms: Sequence[str],
    family: str,
    default: Column | float,
    ridge: float = _RIDGE,
) -> Column:
    """Fit a model of `label` on `terms`, which are SQL expressions over the non-null columns `input_cols`.

    Returns the prediction column, or `default` if there is no training data. `ridge` is the L2 regularisation strength.
    """
    groups = df.groupBy(*input_cols).agg(
        expr(f"avg(double({label})) AS label"), count("*").alias("weight")
    )
    groups = checkpoint(groups)
    variation_checks = (f"min({term}) < max({term})" for term in ("label", *terms))
    mean, label_varies, *term_varies = groups.selectExpr(
        "sum(label * weight) / sum(weight)", *variation_checks
    ).first()
    terms = [
        f"double({term})" for term, is_varying in zip(terms, term_varies) if is_varying
    ]
    if not (terms and label_varies):
        return lit(default if mean is None else mean)

    names = [f"x{i}" for i in range(len(terms))]
    features = groups.selectExpr(
        "label", "weight", *(f"{term} AS {name}" for term, name in zip(terms, names))
    )
    vectors = (
        VectorAssembler(inputCols=names, outputCol="features")
        .transform(features)
        .drop(*names)
        .persist()
    )
    try:
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=ridge
        ).fit(vectors)
    finally:
        vectors.unpersist()
    # Round to six decimals to hide floating-point noise from summation order and keep the output deterministic.
    weighted_terms = [
        f"{coefficient:.6f}D * {term}"
        for coefficient, term in zip(model.coefficients.toArray(), terms)
    ]
    return expr(
        _INVERSE_LINKS[family].format(
            " + ".join([f"{model.intercept:.6f}D", *weighted_terms])
        )
    )


def with_target_encoding(
    df: DataFrame,
    train_df: DataFrame,
    key: str,
    label: str,
    output_col: str,
    smoothing: int = 50,
) -> DataFrame:
    """Add `output_col`: the log ratio of the positive `label` rate for the row's `key` to the overall training rate.

    This encodes a high-cardinality key as one coarse feature. Small groups are shrunk towards 0, as if each had
    `smoothing` extra rows at the overall rate. Unseen keys are encoded as 0.
    """
    groups = checkpoint(
        train_df.groupBy(key).agg(
            expr(f"count_if({label}) AS n_true"), expr("count(*) AS n_rows")
        )
    )
    base_rate = (
        groups.selectExpr("(sum(n_true) + 1) / (sum(n_rows) + 2)").first()[0] or 0.5
    )
    log_lift = log(
        (col("n_true") / base_rate + smoothing) / (col("n_rows") + smoothing)
    )
    return df.join(
        prepare_lookup_table(
            groups.select(key, F.round(log_lift, 1).alias(output_col))
        ),
        key,
        "left",
    ).fillna({output_col: 0.0})
