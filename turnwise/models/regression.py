"""Fit a multinomial logistic regression head to convergence with Spark ML's L-BFGS."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from turnwise.functions.literals import string_array_literal
from turnwise.models.speaker_model import SpeakerModel, collect_classes
from turnwise.settings import EMBEDDING_WIDTH


def fit_softmax(
    chunks: DataFrame, l2_penalty: float = 0.005, width: int = EMBEDDING_WIDTH
) -> tuple[SpeakerModel, dict[str, int]]:
    """Minimize the mean log loss plus ``l2_penalty`` times the sum of squared weights. Biases are zero-centered.

    Returns the model, with its classes in code-point order, and the chunk count per class.
    """
    counts = dict(sorted(collect_classes(chunks.groupBy("label").count())))
    labels = list(counts)
    if len(labels) < 2:
        return SpeakerModel.linear(labels, np.zeros((1, width)), [0.0]), counts
    train_df = chunks.select(
        expr(f"array_position({string_array_literal(labels)}, label) - 1D AS label"),
        array_to_vector(col("embedding").cast("array<double>")).alias("features"),
    )
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-5,
        maxIter=1000,
    ).fit(train_df)
    bias = lr_model.interceptVector.toArray()
    return (
        SpeakerModel.linear(
            labels, lr_model.coefficientMatrix.toArray(), bias - bias.mean()
        ),
        counts,
    )
