"""Decode PCM bytes into waveforms, fixed-length model inputs and spectral features."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnwise.functions import wav
from turnwise.operators.audio import PCM_COLUMNS, with_format
from turnwise.operators.frames import from_matrix, map_columns, max_rows_per_batch

# Maximum clips per encoder call. Spectra use many times more memory than the raw samples.
_CLIPS_PER_BATCH = 256


class Waveform(NamedTuple):
    """Mono samples normalized to [-1, 1] and their sample rate in Hz."""

    samples: np.ndarray
    rate: int


def to_waveforms(batch: pa.RecordBatch) -> list[Waveform]:
    """Decode a batch with the ``PCM_COLUMNS`` into waveforms, averaging channels to mono."""
    return list(iter_waveforms(batch))


def iter_waveforms(batch: pa.RecordBatch) -> Iterator[Waveform]:
    """Decode a batch lazily, row by row. Use for long audio, as decoded samples need up to 4x the memory."""
    for pcm, rate, channels, bits in zip(
        batch["pcm"], *(batch[name].to_pylist() for name in PCM_COLUMNS[1:])
    ):
        dtype, offset, scale = ("u1", 128, 128) if bits == 8 else ("<i2", 0, 32768)
        samples = (
            np.frombuffer(pcm.as_py(), dtype).astype(np.float32) - offset
        ) / scale
        yield Waveform(
            samples if channels == 1 else samples.reshape(-1, channels).mean(1), rate
        )


def fixed_length_inputs(files: DataFrame, length: int) -> DataFrame:
    """Decode readable files into model ``input_values``, truncated or zero-padded to ``length``.

    ``n_real`` counts the non-padding values, and ``truncated`` flags files longer than ``length``.
    """

    def pad_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        inputs = np.zeros((batch.num_rows, length), np.float32)
        for row, (samples, _) in zip(inputs, to_waveforms(batch)):
            row[: len(samples)] = samples
        return [from_matrix(inputs)]

    n_real = f"least(n_frames, {length})"
    truncated_audio = (
        with_format(files)
        .filter("n_frames IS NOT NULL")
        .selectExpr(
            "* EXCEPT (content, n_frames, length_ms, data_offset)",
            f"int({n_real}) AS n_real",
            f"n_frames > {length} AS truncated",
            f"{wav.byte_range('content', 'data_offset', f'data_offset + {n_real} * {wav.FRAME_BYTES}')} AS pcm",
        )
    )
    return map_columns(
        truncated_audio,
        PCM_COLUMNS,
        "input_values ARRAY<FLOAT>",
        lambda: pad_batch,
        max_rows_per_batch(length),
    )


def frames_by_rate(
    waveforms: Sequence[Waveform], frame_size: Callable[[int], int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (rate, waveform index of each frame, zero-padded frames) per sample rate, skipping empty waveforms."""
    rows_by_rate = defaultdict(list)
    for row, waveform in enumerate(waveforms):
        if len(waveform.samples):
            rows_by_rate[waveform.rate].append(row)
    for rate, rows in rows_by_rate.items():
        size, clips = frame_size(rate), [waveforms[row].samples for row in rows]
        frame_counts = np.array([math.ceil(len(clip) / size) for clip in clips])
        signal = np.zeros(frame_counts.sum() * size, np.float32)
        for clip, start in zip(
            clips, ((np.cumsum(frame_counts) - frame_counts) * size).tolist()
        ):
            signal[start : start + len(clip)] = clip
        yield rate, np.repeat(rows, frame_counts), signal.reshape(-1, size)


@dataclass(frozen=True)
class Filterbank:
    """Encodes a clip as its energy distribution over frequency bands, which widen above ``corner_hz``.

    The bands are fixed and cover the speech range; those above a file's Nyquist frequency stay empty.
    Features are therefore independent of loudness, sample rate, bit depth, channel count and other files.
    """

    top_hz: float = 8000
    bands: int = 128
    corner_hz: float = 60
    frame_ms: int = 250

    @property
    def width(self) -> int:
        return self.bands

    def __call__(self, waveforms: Sequence[Waveform]) -> np.ndarray:
        energy = np.zeros((len(waveforms), self.bands))
        for rate, clip_indices, frames in frames_by_rate(
            waveforms, lambda rate: max(rate * self.frame_ms // 1000, 2)
        ):
            size, (rows, clip_offsets) = frames.shape[1], np.unique(
                clip_indices, return_index=True
            )
            power = (
                np.abs(
                    np.fft.rfft(frames * np.hamming(size).astype(np.float32), 2 * size)
                )
                ** 2
            )
            log_freqs = np.log1p(np.fft.rfftfreq(2 * size, 1 / rate) / self.corner_hz)
            band_positions = (
                log_freqs / math.log1p(self.top_hz / self.corner_hz) * (self.bands + 1)
            )
            filter_weights = np.maximum(
                1 - np.abs(band_positions[:, None] - np.arange(1, self.bands + 1)), 0
            )
            energy[rows] = np.add.reduceat(power, clip_offsets) @ filter_weights
        normalized_energy = energy / np.maximum(
            energy.mean(1, keepdims=True), np.finfo(float).tiny
        )
        return np.sqrt(normalized_energy).astype(np.float32)


def with_features(
    segments: DataFrame, encoder: Callable[[list[Waveform]], np.ndarray]
) -> DataFrame:
    """Replace the ``PCM_COLUMNS`` with the encoder's ``embedding``, which is null for a row without audio."""

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        has_audio = batch["pcm"].is_valid().to_numpy(zero_copy_only=False)
        embeddings = from_matrix(encoder(to_waveforms(batch.filter(has_audio))))
        return [embeddings.take(pa.array(np.cumsum(has_audio) - 1, mask=~has_audio))]

    return map_columns(
        segments,
        PCM_COLUMNS,
        "embedding ARRAY<FLOAT>",
        lambda: encode_batch,
        _CLIPS_PER_BATCH,
    )
