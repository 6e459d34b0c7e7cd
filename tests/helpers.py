"""Helpers for building small test inputs and comparing results. All speakers, audio and documents are synthetic."""

import io
import json
import math
import struct
import wave
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from turnwise.sources.tables import SCHEMAS

# Each synthetic voice is a pair of tone frequencies, in Hz.
SPEAKER_FREQUENCIES = {"ada": (20, 70), "bo": (35, 90), "émile": (50, 110)}

_TIME = pa.timestamp("us", "UTC")
_FLOATS = pa.list_(pa.float32())
_COLUMN_TYPES = {
    **dict.fromkeys(
        "recording_id turn_id window_no chunk_id size_bytes".split(), pa.int64()
    ),
    **dict.fromkeys("prediction_id run_id trial_id experiment_id".split(), pa.int64()),
    **dict.fromkeys("chunk_no class_no epoch iteration".split(), pa.int32()),
    **dict.fromkeys(
        "start_s end_s score duration accuracy weighted_precision weighted_recall".split(),
        pa.float64(),
    ),
    **dict.fromkeys(
        "modified_at emitted_at scored_at saved_at logged_at finished_at".split(), _TIME
    ),
    **dict.fromkeys("embedding weights logits".split(), _FLOATS),
    "content": pa.binary(),
    "bias": pa.float32(),
    "equalized_data": pa.bool_(),
    "audio_ref": pa.struct([("path", pa.string()), ("bytes", pa.binary())]),
}


def at(minutes):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples, using the columns of the named input table."""
    columns = [
        part.split()[0]
        for part in SCHEMAS[table_name].split(",")
        if not part.split()[0].endswith(":")
    ]
    return pa.table(
        {
            c: pa.array([row[i] for row in rows], _COLUMN_TYPES.get(c, pa.string()))
            for i, c in enumerate(columns)
        }
    )


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def connect(data_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS.keys() & {path.stem for path in Path(data_dir).iterdir()}:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def make_wav(
    data, rate=250, channels=1, bits=8, tag=1, before=(), declared=None, fmt_extra=b""
):
    """Build a WAV file from raw bytes; ``before`` holds (name, body) chunks that precede the data chunk."""

    def pack_chunk(name, body, size=None):
        return (
            name
            + struct.pack("<I", len(body) if size is None else size)
            + body
            + b"\0" * (len(body) % 2)
        )

    frame_bytes = channels * bits // 8
    fmt = (
        struct.pack(
            "<HHIIHH", tag, channels, rate, rate * frame_bytes, frame_bytes, bits
        )
        + fmt_extra
    )
    chunks = [
        pack_chunk(b"fmt ", fmt),
        *(pack_chunk(*extra) for extra in before),
        pack_chunk(b"data", data, declared),
    ]
    return pack_chunk(b"RIFF", b"WAVE" + b"".join(chunks))


def make_speech_wav(segments, rate=250, channels=1, bits=16, seed=0):
    """Build a WAV file from (speaker, seconds) segments. A speaker is a name, a frequency pair, or None for silence."""
    rng = np.random.default_rng(seed)
    waveforms = []
    for speaker, seconds in segments:
        time = np.arange(int(seconds * rate)) / rate
        tones = sum(
            0.3 * np.sin(2 * np.pi * freq * time)
            for freq in SPEAKER_FREQUENCIES.get(speaker, speaker or ())
        )
        waveforms.append(tones + rng.normal(0, 0.03 if speaker else 0, len(time)))
    samples = np.repeat(np.concatenate(waveforms), channels)
    pcm = (
        (samples * 127 + 128).astype("u1")
        if bits == 8
        else (samples * 32767).astype("<i2")
    )
    return make_wav(pcm.tobytes(), rate, channels, bits)


def parse_wav(content):
    """Return the sample rate, channel count, bit depth and sample bytes as parsed by the ``wave`` module."""
    with wave.open(io.BytesIO(content)) as file:
        return (
            file.getframerate(),
            file.getnchannels(),
            8 * file.getsampwidth(),
            file.readframes(file.getnframes()),
        )


def make_annotation_body(*monologues, **json_kwargs):
    """Build a JSON annotation body from (speaker, start, end) tuples or monologue dicts."""
    items = [
        (
            {"speaker": {"id": item[0]}, "start": item[1], "end": item[2]}
            if isinstance(item, tuple)
            else item
        )
        for item in monologues
    ]
    return json.dumps({"schemaVersion": "2.0", "monologues": items}, **json_kwargs)


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def to_sorted_tuples(data, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted by the non-float, non-list columns."""
    table = (
        data
        if isinstance(data, pa.Table)
        else (data.select(*columns) if columns else data).toArrow()
    )

    def sort_key(row):
        return [
            (value is None, value)
            for value, field in zip(row, table.schema)
            if _is_exact_type(field.type)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _is_close(a, e)]
    assert not mismatches[:3]


def _is_exact_type(data_type):
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))


def _is_close(a, b):
    if a == b:
        return True
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return False
