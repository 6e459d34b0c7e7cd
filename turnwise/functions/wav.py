"""Read and write WAV headers with built-in expressions, so that slicing audio needs no Python UDFs.

Audio is *readable* if it is a RIFF/WAVE file of 8- or 16-bit integer PCM whose data chunk is not
truncated. A *frame* contains one sample per channel.

Spark copies a binary column each time an expression references it. These expressions therefore reference
the column once, in ``array(content)``, and operate on the lambda variable.
"""

PCM = 1

FRAME_BYTES = "(channels * sample_bits DIV 8)"

# The data chunk is almost always reached within this many RIFF chunks; otherwise the rest of the file is scanned.
_TYPICAL_CHUNK_COUNT = 4


def parse_layout(content: str) -> str:
    """Parse the layout of a complete WAV file in any encoding into a single-element array; empty otherwise.

    Fields: encoding, sample_rate, channels, sample_bits, format_offset, data_offset, data_bytes.
    """
    riff = f"filter(array({content}), wav -> {_has_tag('0', 'RIFF')} AND {_has_tag('8', 'WAVE')})"
    stop_condition = f"length(wav) - walk.pos < 8 OR {_has_tag('walk.pos', 'data')}"
    padded_size = f"({_read_uint('walk.pos + 4', 4)} + 1) DIV 2 * 2"
    next_state = f"""named_struct(
        'pos', CAST(least(walk.pos + 8 + {padded_size}, length(wav)) AS INT),
        'fmt', IF({_has_tag('walk.pos', 'fmt ')}, walk.pos + 8, walk.fmt))"""
    header_struct = f"""named_struct(
        'encoding', CAST({_read_uint('walk.fmt', 2)} AS INT),
        'sample_rate', try_cast({_read_uint('walk.fmt + 4', 4)} AS INT),
        'channels', CAST({_read_uint('walk.fmt + 2', 2)} AS INT),
        'sample_bits', CAST({_read_uint('walk.fmt + 14', 2)} AS INT),
        'format_offset', walk.fmt,
        'data_offset', walk.pos + 8L,
        'data_bytes', {_read_uint('walk.pos + 4', 4)},
        'file_bytes', length(wav))"""
    parsed_headers = f"""transform({riff}, wav -> aggregate(
        array({_TYPICAL_CHUNK_COUNT}, CAST(length(wav) DIV 8 AS INT)),
        named_struct('pos', 12, 'fmt', CAST(NULL AS INT)),
        (walk, steps) -> IF({stop_condition}, walk,
            aggregate(array_repeat(0, steps), walk, (walk, unused) -> IF({stop_condition}, walk, {next_state}))),
        walk -> {header_struct}))"""
    return f"""filter({parsed_headers}, h -> h.sample_rate > 0 AND h.channels > 0
        AND h.format_offset + 24L <= h.data_offset AND h.data_offset + h.data_bytes <= h.file_bytes)"""


def parse_supported_format(content: str) -> str:
    """Parse the format of a readable file into a single-element array; empty otherwise.

    Fields: sample_rate, channels, sample_bits, n_frames, length_ms, data_offset.
    """
    n_frames = "h.data_bytes DIV (h.channels * h.sample_bits DIV 8)"
    return f"""transform(
        filter({parse_layout(content)}, h -> h.encoding = {PCM} AND h.sample_bits IN (8, 16)),
        h -> named_struct(
            'sample_rate', h.sample_rate, 'channels', h.channels, 'sample_bits', h.sample_bits,
            'n_frames', {n_frames}, 'length_ms', {n_frames} * 1000 DIV h.sample_rate,
            'data_offset', h.data_offset))"""


def byte_offset_at(ms: str) -> str:
    """Return the byte offset of the frame at ``ms`` in the row's PCM data, clamped to the end of the data."""
    return f"(least(least({ms}, length_ms + 1) * sample_rate DIV 1000, n_frames) * {FRAME_BYTES})"


def byte_range(data: str, start: str, end: str) -> str:
    """Return the bytes in the zero-based, half-open range ``[start, end)``."""
    return (
        f"substring({data}, CAST({start} + 1 AS INT), CAST({end} - ({start}) AS INT))"
    )


def encode(pcm: str) -> str:
    """Encode PCM bytes as a complete WAV file using the row's sample_rate, channels and sample_bits."""
    size = f"length({pcm})"
    return f"""concat(
        binary('RIFF'), {_write_uint(f"36 + {size} + {size} % 2", 4)}, binary('WAVE'),
        binary('fmt '), {_write_uint("16", 4)}, {_write_uint(str(PCM), 2)},
        {_write_uint("channels", 2)}, {_write_uint("sample_rate", 4)},
        {_write_uint(f"sample_rate * {FRAME_BYTES}", 4)}, {_write_uint(FRAME_BYTES, 2)},
        {_write_uint("sample_bits", 2)},
        binary('data'), {_write_uint(size, 4)}, {pcm}, IF({size} % 2 = 1, X'00', X''))"""


def _has_tag(offset: str, tag: str) -> str:
    return f"substring(wav, {offset} + 1, 4) = binary('{tag}')"


def _read_uint(offset: str, n_bytes: int) -> str:
    big_endian_bytes = ", ".join(
        f"substring(wav, {offset} + {i}, 1)" for i in range(n_bytes, 0, -1)
    )
    return f"CAST(conv(hex(concat({big_endian_bytes})), 16, 10) AS BIGINT)"


def _write_uint(value: str, n_bytes: int) -> str:
    byte_swapped = " + ".join(
        f"(shiftright({value}, {8 * i}) & 255) * {256 ** (n_bytes - 1 - i)}L"
        for i in range(n_bytes)
    )
    return f"unhex(lpad(hex({byte_swapped}), {2 * n_bytes}, '0'))"
