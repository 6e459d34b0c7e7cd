"""A trained speaker classifier with its label dictionary and serialization helpers."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row

from turnwise.functions.literals import text
from turnwise.models.networks import AudioTransformer, Parameters, softmax
from turnwise.operators.frames import max_rows_per_batch
from turnwise.operators.waveforms import Filterbank
from turnwise.storage.folders import Folder

# Limit model size because it is sent to every task. Size scales with the speaker count, not the amount of audio.
MAX_CLASSES = 50_000

# Converts waveforms to embeddings.
Encoder = Filterbank | AudioTransformer


@dataclass(frozen=True)
class SpeakerModel:
    """A softmax head whose class ``i`` is the speaker ``labels[i]``. Also accepts audio if ``encoder`` is set."""

    labels: tuple[str, ...]
    parameters: Parameters
    encoder: Encoder | None = None

    @staticmethod
    def linear(
        labels: Sequence[str], weights: Any, bias: Any, encoder: Encoder | None = None
    ) -> SpeakerModel:
        """Build a model whose logits are ``weights @ embedding + bias``."""
        if not labels:
            raise ValueError("A model needs at least one class")
        parameters = {
            "weights": np.array(weights, np.float64),
            "bias": np.array(bias, np.float64),
        }
        return SpeakerModel(tuple(labels), parameters, encoder)

    @staticmethod
    def from_table(classes_df: DataFrame, name: str) -> SpeakerModel:
        """Load a linear model from rows of model_name, class_no, label, weights and bias, ordered by class_no."""
        model_df = classes_df.filter(f"model_name = {text(name)}").selectExpr(
            "class_no", "label", "weights", "bias"
        )
        rows = sorted(collect_classes(model_df))
        if not rows:
            raise ValueError(f"There is no model named {name!r}")
        _, labels, weights, bias = zip(*rows)
        return SpeakerModel.linear(labels, weights, bias)

    @staticmethod
    def from_transformer(tensors_df: DataFrame) -> SpeakerModel:
        """Load a saved audio transformer with its own head, labeling the classes by index."""
        encoder = AudioTransformer.from_table(tensors_df)
        weights, (bias,) = encoder.tensors["head"].T, encoder.tensors["head_bias"]
        return SpeakerModel.linear(
            [f"class {class_id}" for class_id in range(len(bias))],
            weights,
            bias,
            encoder,
        )

    @staticmethod
    def load(folder: Folder) -> SpeakerModel:
        config = folder.read_json("model.json")
        if config is None:
            raise FileNotFoundError(f"No model at {folder.uri}")
        encoder = config["filterbank"] and Filterbank(**config["filterbank"])
        if config["transformer"]:
            encoder = AudioTransformer(load_arrays(folder, "transformer.npz"))
        return SpeakerModel(
            tuple(config["labels"]), load_arrays(folder, "parameters.npz"), encoder
        )

    def save(self, folder: Folder) -> None:
        """Write the weights, then model.json with the encoder type and the label dictionary."""
        config = {
            "filterbank": (
                asdict(self.encoder) if isinstance(self.encoder, Filterbank) else None
            ),
            "transformer": isinstance(self.encoder, AudioTransformer),
            "labels": self.labels,
            "label_ids": {
                label: class_id for class_id, label in enumerate(self.labels)
            },
        }
        save_arrays(folder, "parameters.npz", self.parameters)
        if config["transformer"]:
            save_arrays(folder, "transformer.npz", self.encoder.tensors)
        folder.write_json("model.json", config)

    def for_labels(
        self, labels: Sequence[str], initial_weights: np.ndarray
    ) -> SpeakerModel:
        """Warm-start a model for fine-tuning: known speakers keep their weights, new ones use ``initial_weights``."""
        by_label = dict(zip(self.labels, self.head))
        head = np.array(
            [
                by_label.get(label, np.append(weights, 0))
                for label, weights in zip(labels, initial_weights)
            ]
        )
        return SpeakerModel.linear(labels, head[:, :-1], head[:, -1], self.encoder)

    def with_head(self, head: np.ndarray) -> SpeakerModel:
        return SpeakerModel.linear(self.labels, head[:, :-1], head[:, -1], self.encoder)

    def fingerprint(self) -> str:
        return hashlib.sha256(
            repr(self.labels).encode() + self.head.tobytes()
        ).hexdigest()

    @property
    def head(self) -> np.ndarray:
        """The weight matrix, with one row per class and the bias as the last column."""
        return np.column_stack([self.parameters["weights"], self.parameters["bias"]])

    @property
    def width(self) -> int:
        return self.parameters["weights"].shape[1]

    @property
    def batch_size(self) -> int:
        return max_rows_per_batch(len(self.labels) + self.width)

    def probabilities(self, inputs: Any) -> np.ndarray:
        """Return class probabilities per input, given an embedding matrix or, for audio models, a list of waveforms."""
        embeddings = (
            self.encoder(inputs)
            if self.encoder and isinstance(inputs, list)
            else inputs
        )
        return softmax(
            embeddings @ self.parameters["weights"].T + self.parameters["bias"]
        )

    def predictor(self) -> Callable[[Any], np.ndarray]:
        return self.probabilities


def save_arrays(folder: Folder, name: str, arrays: Parameters) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    folder.create().write_bytes(name, buffer.getvalue())


def load_arrays(folder: Folder, name: str) -> Parameters:
    return dict(np.load(io.BytesIO(folder.read_bytes(name))))


def collect_classes(classes_df: DataFrame, rows_per_class: int = 1) -> list[Row]:
    """Collect a DataFrame with a fixed number of rows per speaker, raising if it exceeds ``MAX_CLASSES`` speakers."""
    rows = classes_df.take(MAX_CLASSES * rows_per_class + 1)
    if len(rows) > MAX_CLASSES * rows_per_class:
        raise ValueError(f"One model can tell at most {MAX_CLASSES} speakers apart")
    return rows
