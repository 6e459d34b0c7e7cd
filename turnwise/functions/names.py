"""Path parsing and naming conventions for clips, chunks and models."""

# Name formats for turn clips, training chunks and experiment models.
CLIP_PATH_FORMAT = "%s/%s/%d-%d.wav"
CHUNK_NAME_FORMAT = "%s-monologue_%d-%s-chunk_%d.wav"
TRIAL_NAME_FORMAT = "trained-example-%s-equalized-%s-iter-%d"

# Logged training runs name checkpoints and archived epochs with these prefixes followed by a number.
CHECKPOINT_PREFIX = "checkpoint-"
ARCHIVE_PREFIX = "final_epoch_"


def file_name(path: str) -> str:
    """Return the basename of a path."""
    return f"substring_index({path}, '/', -1)"


def stem(path: str) -> str:
    """Return the file name without its last extension."""
    return f"regexp_replace({file_name(path)}, '[.][^.]*$', '')"


def speaker_folder(speaker: str) -> str:
    """Convert a diarizer cluster name to a folder name by replacing spaces with underscores."""
    return f"replace({speaker}, ' ', '_')"


def clip_path(recording_path: str, folder: str) -> str:
    """Build a clip's relative path using the row's ``start_ms`` and ``end_ms``."""
    return f"format_string('{CLIP_PATH_FORMAT}', {stem(recording_path)}, {folder}, start_ms, end_ms)"


def chunk_name(audio_path: str, speaker: str) -> str:
    """Build a chunk's file name using the row's ``monologue_no`` and ``chunk_no``."""
    return f"format_string('{CHUNK_NAME_FORMAT}', {stem(audio_path)}, monologue_no, {speaker}, chunk_no)"
