"""Compare parsers with pure-Python references on synthetic JSON documents and WAV files corrupted at every offset."""

import json
import struct

from tests.helpers import (
    at,
    make_annotation_body,
    make_dataframe,
    make_wav,
    to_sorted_tuples,
)
from turnwise.operators.audio import with_format
from turnwise.sources.annotations import latest_documents


def generate_corruptions(original, tokens):
    for offset in range(len(original) + 1):
        head, tail = original[:offset], original[offset:]
        yield from (head, tail, head + tail[1:])
        for token in tokens:
            yield from (head + token + tail, head + token + tail[1:])


def reference_monologue_count(body):
    """Return whether the body is a JSON object, and the length of its monologue list (None if there is no list)."""
    try:
        parsed = json.loads(body)
    except ValueError:
        return False, None
    monologues = parsed.get("monologues") if isinstance(parsed, dict) else None
    return isinstance(parsed, dict), (
        len(monologues) if isinstance(monologues, list) else None
    )


def frame_count(file):
    """Return the number of frames in a WAV file, or None if it is unreadable."""
    offset, fmt_fields = 12, None
    while file[:4] + file[8:12] == b"RIFFWAVE" and offset + 8 <= len(file):
        chunk_id, size = struct.unpack_from("<4sI", file, offset)
        body = file[offset + 8 : offset + 8 + size]
        if chunk_id == b"fmt ":
            fmt_fields = (
                struct.unpack_from("<HHI6xH", body) if len(body) >= 16 else None
            )
        if chunk_id == b"data":
            tag, channels, rate, bits = fmt_fields or (0, 0, 0, 0)
            is_readable = (
                tag == 1
                and channels
                and 0 < rate < 2**31
                and bits in (8, 16)
                and len(body) == size
            )
            return size // (channels * bits // 8) if is_readable else None
        offset += 8 + size + size % 2
    return None


def test_corrupted_documents_match_reference_parser(spark):
    monologue = {"terms": [{"start": 1, "text": 'say "no"'}]}
    bodies = sorted(
        set(
            generate_corruptions(
                make_annotation_body(("O'Ada", 1.5, 2), monologue, ("bo", 3, 4.25)),
                '{}[]",:x\n',
            )
        )
    )
    annotations_df = make_dataframe(
        spark, "annotation_files", [(body, None, at(0), body) for body in bodies]
    )
    parsed_df = latest_documents(annotations_df).selectExpr(
        "annotation_file", "valid_json", "array_size(monologues)"
    )
    assert to_sorted_tuples(parsed_df) == [
        (body, *reference_monologue_count(body)) for body in bodies
    ]


def test_trailing_content_and_non_finite_literals_are_invalid_json(spark):
    valid_body = make_annotation_body(("ada", 1, 2))
    suffixes = [', "x": 1', ", {}", ', "end": true}', '], "end": true}', " {}"]
    invalid_bodies = [
        *(valid_body + suffix for suffix in suffixes),
        *(valid_body.replace("1", literal) for literal in ("NaN", "-Infinity")),
    ]
    annotations_df = make_dataframe(
        spark,
        "annotation_files",
        [(body, None, at(0), body) for body in [valid_body, *invalid_bodies]],
    )
    assert to_sorted_tuples(
        latest_documents(annotations_df).filter("valid_json"), "annotation_file"
    ) == [(valid_body,)]


def test_corrupted_wav_files_match_reference_parser(spark):
    valid_wav = make_wav(
        bytes(range(13)), channels=2, bits=16, before=[(b"LIST", b"odd")]
    )
    files = list(
        generate_corruptions(valid_wav, [b"\x00", b"\x01", b"\x08", b"\x7f", b"\xff"])
    )
    recordings_df = make_dataframe(
        spark,
        "recordings",
        [(n, "", at(0), content) for n, content in enumerate(files)],
    )
    assert to_sorted_tuples(
        with_format(recordings_df), "recording_id", "n_frames"
    ) == list(enumerate(map(frame_count, files)))
