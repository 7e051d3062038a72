"""Logistic regression on binary token-presence features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.models.features import token_axes, token_vectors
from repotide.plans.lineage import materialize_with_counts, new_work_dir

MAX_PASSES = 2000


def predict_probability(
    examples: DataFrame, inference_df: DataFrame, penalty: float = 20
) -> DataFrame:
    """Score `inference_df`, replacing `tokens` with the `probability` of the positive class.

    The model is trained on the `tokens` and boolean `label` of `examples`, ignoring null labels.
    Every token is a feature; the L2 `penalty` is relative to the summed loss, so a token's weight
    grows with the evidence for it. If either class has no examples, every row gets the
    Laplace-smoothed positive rate.
    """
    label = F.col("label")
    labelled = examples.filter(label.isNotNull()).select("tokens", label.cast("double"))
    train_df, (n_positive, n_negative) = materialize_with_counts(
        labelled, label == 1, label == 0
    )
    passthrough_cols = inference_df.drop("tokens").columns
    if not (n_positive and n_negative):
        smoothed_rate = (n_positive + 1) / (n_positive + n_negative + 2)
        return inference_df.select(
            *passthrough_cols, F.lit(smoothed_rate).alias("probability")
        )

    model_path = new_work_dir(inference_df.sparkSession, "model")
    vocabulary = token_axes(train_df)
    reg_param = penalty / (n_positive + n_negative)
    model = LogisticRegression(
        regParam=reg_param, standardization=False, tol=1e-4, maxIter=MAX_PASSES
    ).fit(token_vectors(train_df, vocabulary))
    if model.summary.totalIterations >= MAX_PASSES:
        raise ArithmeticError(f"the classifier did not converge in {MAX_PASSES} passes")
    model.save(model_path)
    # Reload the model: a freshly fitted one references its session, which is not always serializable.
    scored = LogisticRegressionModel.load(model_path).transform(
        token_vectors(inference_df, vocabulary)
    )
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )
