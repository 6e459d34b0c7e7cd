"""A saved audio transformer used as a frozen speaker encoder. Only the classification head is trained."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from turnwise.operators.waveforms import Waveform, frames_by_rate

Parameters = dict[str, np.ndarray]

# Limit the number of weights because the model is sent to every task.
MAX_WEIGHTS = 10_000_000

# Input features: five frames per second, each with the spectral magnitudes at multiples of this base frequency.
_STEPS_PER_SECOND, _LOWEST_HZ = 5, 5


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


@dataclass(frozen=True)
class AudioTransformer:
    """A single pre-norm encoder layer (Vaswani et al. 2017) that embeds a clip by mean-pooling its hidden states.

    Clips longer than the maximum sequence length are split into multiple windows.
    """

    tensors: Parameters

    @staticmethod
    def from_table(tensors_df: DataFrame) -> AudioTransformer:
        """Load the model from a DataFrame with columns tensor, n_rows, n_columns and weights."""
        if (
            not 0
            < (tensors_df.selectExpr("sum(size(weights))").first()[0] or 0)
            <= MAX_WEIGHTS
        ):
            raise ValueError(
                f"An audio model must have from 1 to {MAX_WEIGHTS} weights"
            )
        rows = sorted(
            tensors_df.select("tensor", "weights", "n_rows", "n_columns").collect()
        )
        return AudioTransformer(
            {name: np.reshape(weights, shape) for name, weights, *shape in rows}
        )

    @property
    def width(self) -> int:
        return self.tensors["input"].shape[1]

    def __call__(self, waveforms: Sequence[Waveform]) -> np.ndarray:
        pooled = np.zeros((len(waveforms), self.width))
        n_positions = len(self.tensors["position"])
        frequencies = _LOWEST_HZ * np.arange(1, len(self.tensors["input"]) + 1)
        for rate, clip_ids, frames in frames_by_rate(
            waveforms, lambda rate: -(-rate // _STEPS_PER_SECOND)
        ):
            fourier_basis = np.exp(
                -2j * np.pi * np.outer(np.arange(frames.shape[1]), frequencies) / rate
            )
            spectra = np.log1p(100 * np.abs(frames @ fourier_basis) / frames.shape[1])
            position_ids = (
                np.arange(len(clip_ids)) - np.searchsorted(clip_ids, clip_ids)
            ) % n_positions
            states = self._states(
                spectra, np.cumsum(position_ids == 0) - 1, position_ids
            )
            np.add.at(pooled, clip_ids, states / np.bincount(clip_ids)[clip_ids, None])
        return pooled.astype(np.float32)

    def _states(
        self, spectra: np.ndarray, window_ids: np.ndarray, position_ids: np.ndarray
    ) -> np.ndarray:
        t = self.tensors
        states = np.zeros((window_ids[-1] + 1, *t["position"].shape))
        attention_mask = np.full(states.shape[:2], -np.inf)
        states[window_ids, position_ids] = (
            spectra @ t["input"] + t["input_bias"] + t["position"][position_ids]
        )
        attention_mask[window_ids, position_ids] = 0
        query, key, value = (
            _layer_norm(states) @ t[name] for name in ("query", "key", "value")
        )
        states += (
            softmax(query @ key.mT / self.width**0.5 + attention_mask[:, None])
            @ value
            @ t["output"]
        )
        states = states[window_ids, position_ids]
        states += (
            np.maximum(_layer_norm(states) @ t["up"] + t["up_bias"], 0) @ t["down"]
            + t["down_bias"]
        )
        return _layer_norm(states)


def _layer_norm(states: np.ndarray) -> np.ndarray:
    return (states - states.mean(-1, keepdims=True)) / np.sqrt(
        states.var(-1, keepdims=True) + 1e-5
    )
