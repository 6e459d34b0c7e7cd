"""Small edge-case tables, each skewed so that a single hot key holds most of its rows.

All data is synthetic, including the deliberately corrupted audio and JSON.
"""

import random

from tests.helpers import at, make_annotation_body, make_wav, write_table

NAN, INF = float("nan"), float("inf")
LABELS = ["zoe", "émile", "Ada", "ada "]
FEED, UNKNOWN_RECORDING = 1, 99


def write_edge_case_tables(output_dir):
    builders = [
        recordings,
        diarized_turns,
        turn_scores,
        window_scores,
        annotation_files,
        labeled_clips,
        chunk_dataset,
        corpus_files,
        model_classes,
        eval_logits,
        run_folders,
        trial_scores,
    ]
    for builder in builders:
        write_table(
            output_dir / f"{builder.__name__}.parquet", builder.__name__, builder()
        )


def shuffle_with_duplicates(rows):
    """Duplicate every fifth row and return all rows in shuffled order."""
    shuffled = rows + rows[::5]
    random.Random(0).shuffle(shuffled)
    return shuffled


def audio_files():
    noise = random.Random(1).randbytes
    return [
        None,
        make_wav(noise(250 * 95 + 1)),
        make_wav(noise(4 * 333 * 61 + 3), rate=333, channels=2, bits=16),
        make_wav(
            noise(250 * 60),
            before=[(b"LIST", b"data\x01\0\0\0x"), *[(b"JUNK", b"odd")] * 9],
        ),
        make_wav(noise(8000 * 30 + 1), rate=8000, fmt_extra=b"\0\0"),
        make_wav(noise(625)),
        make_wav(noise(624)),
        make_wav(noise(124)),
        make_wav(b""),
        make_wav(noise(1000)) + b"LIST\x02\0\0\0ab",
        make_wav(noise(1001))[:-1],
        make_wav(noise(1000), declared=1002),
        make_wav(noise(1000), declared=2**32 - 1),
        make_wav(noise(1000), tag=85),
        make_wav(noise(999), bits=24),
        make_wav(noise(1000), rate=0),
        make_wav(noise(1000), channels=0),
        make_wav(noise(1000))[:40],
        make_wav(noise(1000))[:30],
        b"RIFF\x10\0\0\0WAVEdata\x04\0\0\0abcd",
        b"RIFF\0\0\0\0WAVE" + bytes(200),
        b"ID3" + noise(200),
        b"",
    ]


def recordings():
    return [
        (n, f"audio/room {n}/take.{n % 3}.wav", at(n), content)
        for n, content in enumerate(audio_files(), FEED)
    ]


def _make_turns():
    rng = random.Random(2)
    spans = []
    # Adjacent, overlapping and coincident turns around hour boundaries, including offsets beyond 2**32 milliseconds.
    for recording_id, start in [
        (FEED, 3550),
        (FEED, 7170),
        (FEED, 3600 * 1200 - 40),
        (2, 0),
        (3, 20),
        (5, 25),
    ]:
        for _ in range(40):
            duration = rng.choice([0.25, 0.5, 2.499, 2.5, 4, 7.0005])
            spans.append(
                (
                    recording_id,
                    start,
                    start + duration,
                    rng.choice(["S 0", "S 0", "S_0", "S_1", None]),
                )
            )
            start = rng.choice(
                [start + duration] * 5
                + [start, start + duration / 2, start + duration + 1]
            )
    spans += [(FEED, 20_000 + 1500 * n, 21_500 + 1500 * n, "S_2") for n in range(8)]
    spans += [
        (FEED, 50_410, 50_420, "S_0"),
        (FEED, 50_415, 50_417, "S_1"),
        (FEED, 50_420, 50_430, "S_0"),
    ]
    spans += [
        (2, 1, 200, "S_3"),
        (4, 29.9, 60, "S_0"),
        (4, 60, 61, "S_0"),
        (5, 29, 31, "S_0"),
        (9, 0, 1, "S_0"),
    ]
    spans += [
        (6, 0, 1, "S_0"),
        (6, 0, 1, "S 0"),
        (6, 1.0001, 1.0002, "S_0"),
        (8, 0.0001, 0.0002, "S_0"),
    ]
    spans += [(12, 0, 2, "S_0"), (UNKNOWN_RECORDING, 0, 2, "S_0")]
    spans += [
        (2, *times, "S_0")
        for times in [
            (None, 1),
            (0, None),
            (NAN, 1),
            (0, NAN),
            (0, INF),
            (-1, 1),
            (2, 2),
        ]
    ]
    return list(enumerate(spans))


def diarized_turns():
    return shuffle_with_duplicates(
        [
            (n, recording_id, start, end, "A", speaker, at(n))
            for n, (recording_id, start, end, speaker) in _make_turns()
        ]
    )


def turn_scores():
    rng, rows = random.Random(3), []
    for turn_id, (recording_id, _, _, speaker) in _make_turns():
        dominant_label = LABELS[int(speaker[-1])] if speaker else rng.choice(LABELS)
        for chunk in (
            [0, 1, 63, 64, 99, 700]
            if speaker in ("S_2", "S_3")
            else range(rng.choice([0, 1, 2, 2, 5]))
        ):
            for label in [*LABELS, "stranger"]:
                scores = (
                    [0.85, 0.85, 0.9, 0.99, 0.84]
                    if label == dominant_label
                    else [0.0, 0.01, 0.02, 0.85]
                )
                if rng.random() < 0.95:
                    rows.append(
                        (
                            recording_id,
                            turn_id,
                            chunk,
                            label,
                            rng.choice(scores * 6 + [None, NAN, INF]),
                            at(turn_id),
                        )
                    )
    return shuffle_with_duplicates(
        [*rows, (2, 120, -1, "zoe", 1.0, at(0)), (2, 9999, 0, "zoe", NAN, at(0))]
    )


def window_scores():
    rng, rows = random.Random(4), []
    window_keys = [
        (FEED, n) for start in (490, 1780, 2**22) for n in range(start, start + 50)
    ]
    window_keys += [
        (recording_id, n)
        for recording_id in (2, 3, 6, 7, 9, 12, UNKNOWN_RECORDING)
        for n in range(-1, 50)
    ]
    for recording_id, window in window_keys:
        for minutes in rng.sample(
            [0, 1439, 1440, 9000], rng.choice([0, 1, 1, 1, 1, 1, 2, 3])
        ):
            label = rng.choice([LABELS[window // 30 % 4]] * 12 + [None, "zoe"])
            rows.append(
                (
                    recording_id,
                    window,
                    label,
                    rng.choice([0.85, 0.97] * 9 + [0.8, None, NAN, INF]),
                    at(minutes),
                )
            )
    return shuffle_with_duplicates(
        rows + [(FEED, n, "zoe", 0.9, at(5)) for n in range(3500, 5500)]
    )


def annotation_files():
    def make_monologue(speaker, start, end):
        word_spans = [
            (start + step, start + step + 0.3335)
            for step in range(min(int(end - start), 30))
        ]
        terms = [
            {"start": a, "end": b, "text": "word", "type": "WORD"}
            for a, b in [*word_spans, (end, end), (3, 2)]
        ]
        terms[1:1] = [
            {"text": ",", "type": "PUNCTUATION"},
            {"text": "untimed", "type": "WORD"},
            None,
            7,
            "um",
            [],
        ]
        return {
            "speaker": {"id": speaker, "name": None},
            "start": start,
            "end": end,
            "terms": terms,
            "extra": [{}],
        }

    path_by_id = {n: path for n, path, _, _ in recordings()}
    valid_body = make_annotation_body(
        make_monologue("ZOE", 0, 4.5),
        make_monologue("Émile", 28.0005, 33.0015),
        ("Ada ", 58, 120),
    )
    invalid_monologues = [
        {"start": 0, "end": 2},
        (None, 0, 2),
        ("zoe", 3, 1),
        ("zoe", -1, 2),
        ("zoe", "1", 2),
        None,
        {},
    ]
    versions = {
        "a/meeting.v1.json": [
            (2, make_annotation_body(("zoe", 0, 9), ("bo", 9, 12))),
            (2, "{"),
            (2, valid_body),
        ],
        "b/meeting.v1.json": [
            (
                2,
                make_annotation_body(
                    make_monologue("zoe", 0, 2.5),
                    *invalid_monologues,
                    ("zoe", 10, 12.499),
                    indent=2,
                ),
            )
        ],
        "feed.json": [
            (
                FEED,
                make_annotation_body(
                    *(
                        make_monologue(LABELS[n % 4], 3540 + 9 * n, 3551 + 9 * n)
                        for n in range(20)
                    )
                ),
            )
        ],
        "stereo.json": [(3, valid_body)],
        "silent.json": [(9, valid_body)],
        "cut.json": [(3, valid_body), (3, valid_body[:-1])],
        "halved.json": [(3, valid_body[: len(valid_body) // 2])],
        "trailing.json": [(3, valid_body + " x")],
        "list.json": [(3, f"[{valid_body}]")],
        "null.json": [(3, valid_body), (3, None)],
        "blank.json": [(3, "")],
        "bare.json": [(3, "{}")],
        "wrong.json": [(3, '{"monologues": 3}')],
        "mixed.json": [
            (3, make_annotation_body(7, make_monologue("zoe", 0.1, 3.3335), [], "note"))
        ],
        "empty.json": [(3, valid_body), (3, make_annotation_body())],
        "orphan.json": [(None, valid_body)],
        "unreadable.json": [(12, valid_body)],
        **{
            f"copy/{n}.json": [(2, make_annotation_body(("zoe", n, n + 3)))]
            for n in range(8)
        },
    }
    rows = [
        (file, path_by_id.get(n), at(i), body)
        for file in versions
        for i, (n, body) in enumerate(versions[file])
    ]
    return shuffle_with_duplicates(
        [*rows, ("lost.json", "audio/gone.wav", at(0), valid_body)]
    )


def labeled_clips():
    files = audio_files()
    paths = [f"labeled/big/Émile/{n}.wav" for n in range(len(files))]
    paths += [
        f"labeled/{conversation}/{speaker}/a b.v2.wav"
        for conversation in ("big", "big-2", "c")
        for speaker in ("Zoe", "zoe ")
    ]
    paths += [
        "x/c/zoe/x.wav",
        *(
            f"labeled/c/{name}"
            for name in ("zoe/x.WAV", "zoe/x.txt", "x.wav", "zoe/old/x.wav")
        ),
    ]
    return [
        (path, at(n), files[n] if n < len(files) else files[5])
        for n, path in enumerate(paths)
    ]


def _make_edge_case_vector(rng, dim, make_value):
    vector = [make_value() for _ in range(dim)]
    invalid_vectors = [
        None,
        [],
        vector[1:],
        [*vector, 0],
        *([*vector[1:], value] for value in (None, NAN, INF, -INF)),
    ]
    return rng.choice(invalid_vectors) if rng.random() < 0.2 else vector


def chunk_dataset():
    rng, rows = random.Random(5), []
    for n in range(300):
        conversation = rng.choice(["big"] * 8 + [None, *"abcdefgh"])
        audio_path = rng.choice(["x/a.wav", "/abs/a.wav", "", None, None])
        audio_struct = rng.choice([None, {"path": "b.wav"}, {"path": None}])
        embedding = _make_edge_case_vector(rng, 16, lambda: rng.choice([-1, 0, 0.5, 1]))
        label = rng.choice([*LABELS[:3], None, "stranger", ""])
        rows.append(
            (
                n,
                conversation,
                label,
                audio_path,
                audio_struct,
                rng.choice([2, 0.5, None, NAN, INF]),
                embedding,
            )
        )
    return [
        *rows,
        (300, "a", "loner", "a.wav", None, NAN, [1] * 16),
        (301, "b", "zoe", "a.wav", None, 2, [900] * 16),
    ]


def corpus_files():
    names = [f"r1_{n % 4}_{n}.wav" for n in range(30)]
    names += [
        "r2_1_1.flac",
        "r2_1_2.flac",
        "R1_1_1.wav",
        "r3_7.wav",
        "r3_7.flac",
        "_r4_1.wav",
        "_r5_1.wav",
    ]
    names += ["r6__1.wav", "r6_1_1.wav", "r7-1-1.wav", "r1_9_9.WAV", "r1_9_9.txt"]
    return [(f"corpus/kit_a/{name}", 100, at(0), None) for name in names]


def model_classes():
    rng = random.Random(6)
    weights = [[rng.choice([-1, 0, 1]) for _ in range(16)] for _ in range(3)]
    return [
        ("meeting", n, label, weights[n % 3], 0)
        for n, label in reversed(list(enumerate(LABELS)))
    ]


def eval_logits():
    rng = random.Random(7)
    rows = [
        (
            n,
            rng.choice([1] * 6 + [2, 3, 4]),
            rng.choice([1, 2, 10]),
            rng.choice([*LABELS, *LABELS, None, "stranger"]),
            _make_edge_case_vector(
                rng, 4, lambda: rng.choice([0, 0, 1, 2.5, -3000, 3000])
            ),
            at(n),
        )
        for n in range(200)
    ]
    ties = [(200 + epoch, 5, epoch, "zoe", [1, 1, 1, 1], at(0)) for epoch in (1, 2)]
    return shuffle_with_duplicates([*rows, *ties, (210, 5, 3, "zoe", None, at(0))])


def run_folders():
    entries = {
        1: [
            "checkpoint-900",
            "checkpoint-1000",
            "checkpoint-01000",
            "checkpoint-best",
            "tmp-checkpoint-5000",
        ],
        2: [
            "config.json",
            "checkpoint-",
            f"checkpoint-{'9' * 19}",
            "checkpoint-٣",
            "checkpoint-7\n",
        ],
        3: [
            f"checkpoint-{'9' * 18}",
            "checkpoint-0",
            "final_epoch_1",
            "final_epoch_2",
            "final_epoch_10",
        ],
        5: ["final_epoch_01", "old/final_epoch_1", "final_epoch_1", "final_epoch_2"],
    }
    return [
        (f"runs/{run}/{name}", run, at(n == 0))
        for run, names in entries.items()
        for n, name in enumerate(names)
    ]


def trial_scores():
    rng, rows = random.Random(8), []
    for n in range(120):
        size = rng.choice(["15-minutes", "30-minutes", "60-minutes", "2-hours"])
        metrics = [rng.choice([rng.random()] * 25 + [None, NAN, INF]) for _ in range(4)]
        rows.append(
            (
                n,
                rng.choice([1, 1, 1, 2]),
                size,
                n % 3 == 0,
                rng.randint(0, 5),
                *metrics,
                at(n % 4),
            )
        )
    zero_variance_rows = [
        (200 + n, 3, "15-minutes", False, n, 1.0, 0.1, 0.0001, 12345678.9, at(0))
        for n in range(3)
    ]
    return shuffle_with_duplicates(
        [
            *rows,
            *zero_variance_rows,
            (300, 4, "15-minutes", True, 0, None, None, None, None, at(0)),
        ]
    )
