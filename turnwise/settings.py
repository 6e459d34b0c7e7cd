"""Defaults shared by all jobs."""

from dataclasses import dataclass

# Minimum probability required to assign a speaker label to a turn or window.
CONFIDENCE_THRESHOLD = 0.85

# Number of dimensions in a voice embedding.
EMBEDDING_WIDTH = 16

SPLITS = ("train", "test", "valid")

# Default seeds for conversation holdouts, for corpus splits and training, and for experiments.
HOLDOUT_SEED = 60
DEFAULT_SEED = 42
EXPERIMENT_SEED = 182318512


@dataclass(frozen=True)
class ChunkLimits:
    """Audio is split into chunks of ``max_ms``; a final chunk shorter than ``min_ms`` is dropped."""

    min_ms: int = 500
    max_ms: int = 2000

    def __post_init__(self) -> None:
        if not 0 <= self.min_ms <= self.max_ms or self.max_ms == 0:
            raise ValueError(
                f"Chunk limits need 0 <= min_ms <= max_ms and max_ms > 0, got {self}"
            )


CHUNK_LIMITS = ChunkLimits()
