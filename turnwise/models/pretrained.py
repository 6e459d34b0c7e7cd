"""Pretrained ONNX audio networks used as classifiers or speaker encoders. Requires onnxruntime on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from turnwise.models.networks import softmax
from turnwise.models.scoring import CustomClassifier
from turnwise.models.speaker_model import SpeakerModel
from turnwise.operators.audio import PCM_COLUMNS, extract_readable_pcm
from turnwise.operators.frames import from_matrix, map_columns
from turnwise.operators.resampling import MODEL_RATE, resample
from turnwise.operators.waveforms import Waveform, to_waveforms
from turnwise.settings import CHUNK_LIMITS
from turnwise.storage.folders import Folder, Location

GRAPH_FILE = "model.onnx"

# Maximum size of the broadcast graph, and the number of windows per inference batch.
MAX_GRAPH_BYTES = 1536 << 20
_WINDOWS_PER_CALL = 16


@dataclass(frozen=True)
class PretrainedNetwork:
    """A network that maps a batch of equal-length waveforms to one vector each: logits or an embedding."""

    graph: Broadcast[bytes]
    labels: tuple[str, ...]
    rate: int
    normalize: bool
    window_ms: int

    @staticmethod
    def load(
        spark: SparkSession, location: Location, window_ms: int = CHUNK_LIMITS.max_ms
    ) -> PretrainedNetwork:
        """Read an export: model.onnx and, if present, config.json and preprocessor_config.json.

        These give the classes (``id2label``) and how to prepare the sound (``sampling_rate``, ``do_normalize``).
        """
        folder = Folder.at(spark, location)
        graph = folder.read_bytes(GRAPH_FILE)
        if len(graph) > MAX_GRAPH_BYTES:
            raise ValueError(
                f"The network in {folder.uri} is too large to be sent to every executor"
            )
        id2label = (folder.read_json("config.json") or {}).get("id2label", {})
        preprocessor_config = folder.read_json("preprocessor_config.json") or {}
        return PretrainedNetwork(
            spark.sparkContext.broadcast(graph),
            tuple(id2label[str(class_id)] for class_id in range(len(id2label))),
            preprocessor_config.get("sampling_rate", MODEL_RATE),
            preprocessor_config.get("do_normalize", False),
            window_ms,
        )

    def classifier(self, head: SpeakerModel | None = None) -> CustomClassifier:
        """Build a classifier from the network's own classes, or from a ``head`` trained on its embeddings."""
        if head is None and not self.labels:
            raise ValueError("The network has no classes of its own; give it a head")

        def make_predict_fn() -> Callable[[Sequence[Waveform]], np.ndarray]:
            infer = self._start()
            to_probabilities = head.probabilities if head else softmax
            return lambda waveforms: to_probabilities(infer(waveforms))

        return CustomClassifier(head.labels if head else self.labels, make_predict_fn)

    def embed(self, files: DataFrame) -> DataFrame:
        """Replace ``content`` with the network's output as ``embedding``, dropping unreadable files."""

        def make_batch_fn() -> Callable[[pa.RecordBatch], list[pa.Array]]:
            infer = self._start()
            return lambda batch: [
                from_matrix(infer(to_waveforms(batch)).astype(np.float32))
            ]

        readable = extract_readable_pcm(files)
        return map_columns(
            readable,
            PCM_COLUMNS,
            "embedding ARRAY<FLOAT>",
            make_batch_fn,
            CustomClassifier.batch_size,
        )

    def _start(self) -> Callable[[Sequence[Waveform]], np.ndarray]:
        """Create a task's inference function. A clip's output is the length-weighted mean over its windows."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        session = onnxruntime.InferenceSession(self.graph.value, options)
        input_name = session.get_inputs()[0].name
        window_size = self.rate * self.window_ms // 1000

        def infer(waveforms: Sequence[Waveform]) -> np.ndarray:
            clips = [self._windows(waveform, window_size) for waveform in waveforms]
            windows = [window for clip in clips for window in clip]
            padded = np.stack(
                [np.pad(window, (0, window_size - len(window))) for window in windows]
            )
            batches = np.split(
                padded, range(_WINDOWS_PER_CALL, len(padded), _WINDOWS_PER_CALL)
            )
            outputs = np.concatenate(
                [session.run(None, {input_name: batch})[0] for batch in batches]
            )
            weights = np.array([[max(len(window), 1)] for window in windows])
            clip_offsets = np.cumsum([0, *map(len, clips[:-1])])
            return np.add.reduceat(outputs * weights, clip_offsets) / np.add.reduceat(
                weights, clip_offsets
            )

        return infer

    def _windows(self, waveform: Waveform, window_size: int) -> list[np.ndarray]:
        samples = resample(waveform, self.rate)
        if self.normalize and len(samples):
            samples = (samples - samples.mean()) / np.sqrt(samples.var() + 1e-7)
        return np.split(samples, range(window_size, len(samples), window_size))
