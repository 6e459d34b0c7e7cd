"""Batch classifier inference on DataFrames, without a shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from turnwise.functions.numbers import is_valid_vector
from turnwise.models.speaker_model import SpeakerModel
from turnwise.operators.audio import PCM_COLUMNS
from turnwise.operators.frames import from_matrix, map_columns, to_matrix
from turnwise.operators.waveforms import to_waveforms
from turnwise.settings import EMBEDDING_WIDTH


@dataclass(frozen=True)
class CustomClassifier:
    """A user-defined classifier that can be used for scoring in place of a ``SpeakerModel``.

    ``predictor`` is called once per task, so load weights there. It returns a function that maps a batch
    to one row of probabilities per input, in the order of ``labels``. A batch is a matrix of
    embeddings with ``width`` columns, or a list of ``Waveform`` for audio jobs. It has at most
    ``batch_size`` inputs.
    """

    labels: Sequence[str]
    predictor: Callable[[], Callable[[Any], np.ndarray]]
    width: int = EMBEDDING_WIDTH
    batch_size: int = 256


Classifier = SpeakerModel | CustomClassifier


def score_embeddings(
    df: DataFrame, classifier: Classifier, all_scores: bool = False
) -> DataFrame:
    """Replace ``embedding`` with pred_label and its probability, ``score``. Both are null for invalid embeddings.

    If there is a ``true_label`` column, also add ``p_true``, which is 0 for speakers unknown to the model.
    ``all_scores`` adds ``pred_scores``, the probabilities in class order.
    """
    embedding_expr = f"IF({is_valid_vector('embedding', classifier.width)}, embedding, NULL) AS embedding"
    validated = df.selectExpr("* EXCEPT (embedding)", embedding_expr)
    return _score(
        validated,
        classifier,
        ["embedding"],
        lambda batch: to_matrix(batch["embedding"]),
        all_scores,
    )


def score_audio(
    clips: DataFrame, classifier: Classifier, all_scores: bool = False
) -> DataFrame:
    """Score audio clips like ``score_embeddings``, passing only the waveforms to the classifier."""
    if isinstance(classifier, SpeakerModel) and classifier.encoder is None:
        raise ValueError("This model was trained on embeddings and cannot score audio")
    return _score(clips, classifier, PCM_COLUMNS, to_waveforms, all_scores)


def _score(
    df: DataFrame,
    classifier: Classifier,
    input_cols: Sequence[str],
    to_inputs: Callable[[pa.RecordBatch], Any],
    all_scores: bool,
) -> DataFrame:
    has_true_label = "true_label" in df.columns

    def make_batch_fn() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        predict = classifier.predictor()
        labels = pa.array(classifier.labels, pa.string())

        def score_batch(input_batch: pa.RecordBatch) -> list[pa.Array]:
            valid_mask = (
                input_batch[input_cols[0]].is_valid().to_numpy(zero_copy_only=False)
            )
            batch = (
                input_batch
                if valid_mask.all()
                else input_batch.filter(pa.array(valid_mask))
            )
            shape = (batch.num_rows, len(labels))
            scores = (
                np.asarray(predict(to_inputs(batch)), np.float64)
                if batch.num_rows
                else np.empty(shape)
            )
            if scores.shape != shape:
                raise ValueError(
                    f"The classifier must return an array of shape {shape}, not {scores.shape}"
                )
            columns = [labels.take(scores.argmax(1)), pa.array(scores.max(1))]
            if has_true_label:
                true_ids = (
                    pc.index_in(batch["true_label"], labels).fill_null(-1).to_numpy()
                )
                columns.append(
                    pa.array(
                        np.where(
                            true_ids < 0,
                            0.0,
                            scores[np.arange(len(true_ids)), true_ids],
                        )
                    )
                )
            if all_scores:
                columns.append(from_matrix(scores))
            take_indices = pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)
            return (
                columns
                if valid_mask.all()
                else [column.take(take_indices) for column in columns]
            )

        return score_batch

    output_fields = ["pred_label STRING", "score DOUBLE"]
    output_fields += ["p_true DOUBLE"] if has_true_label else []
    output_fields += ["pred_scores ARRAY<DOUBLE>"] if all_scores else []
    return map_columns(
        df, input_cols, ", ".join(output_fields), make_batch_fn, classifier.batch_size
    )
