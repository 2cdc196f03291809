"""Blocks of symbols coded by a static range asymmetric numeral system (rANS).

Symbol ``i`` of a block belongs to lane ``i % lanes``; the lanes' states advance together
as one vector. A block holds its lanes' first states and, every few steps, a checkpoint
with the states at that step, from which decoding can start as well.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE = 20  # frequencies add up to 2 ** SCALE
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEADER = struct.Struct("<4sIIIIII")
_MAGIC = b"rAN1"
LANES = 1024
STEPS_PER_CHECKPOINT = 256


class Frequencies:
    """Frequencies of all symbols, scaled so that every counted symbol keeps at least 1."""

    def __init__(self, counts: np.ndarray):
        present, total = int((counts > 0).sum()), max(1, int(counts.sum()))
        if present > 1 << SCALE - 1:
            raise ValueError(f"more than {1 << SCALE - 1} different symbols")
        spread = (counts.astype(np.float64) / total * ((1 << SCALE) - present)).astype(np.int64)
        freq = np.where(counts > 0, spread + 1, 0)
        if present:
            freq[np.argmax(freq)] += (1 << SCALE) - freq.sum()
        self.freq = freq.astype(np.uint64)
        self.start = (np.cumsum(freq) - freq).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)


def encode_block(ids: np.ndarray, table: Frequencies) -> bytes:
    """One independent block; ``ids`` may be empty."""
    n = len(ids)
    lanes = min(LANES, max(1, n // STEPS_PER_CHECKPOINT))
    steps = -(-n // lanes)
    state = np.full(lanes, _LOW)
    words: list[np.ndarray] = []
    points: list[tuple[int, np.ndarray]] = []
    emitted = 0
    for step in range(steps - 1, -1, -1):
        s = ids[step * lanes:(step + 1) * lanes]
        f, x = table.freq[s], state[:len(s)]
        full = x >= f << np.uint64(63 - SCALE)
        out = x[full]
        words.append(out.astype(np.uint32))
        emitted += len(out)
        x = np.where(full, x >> _WORD, x)
        q = x // f
        state[:len(s)] = (q << np.uint64(SCALE)) + (x - q * f) + table.start[s]
        if step and step % STEPS_PER_CHECKPOINT == 0:
            points.append((emitted, state.copy()))
    # The stream is read from the first step on, so a checkpoint counts words from the end.
    points.reverse()
    body = b"".join([state.astype("<u8").tobytes(),
                     np.array([emitted - e for e, _ in points], "<u4").tobytes(),
                     *[x.astype("<u8").tobytes() for _, x in points],
                     *[w.astype("<u4").tobytes() for w in reversed(words)]])
    return _HEADER.pack(_MAGIC, n, lanes, len(points), len(body), zlib.crc32(body), zlib.crc32(ids.astype("<u4").tobytes())) + body


def block_size(data: bytes, at: int = 0) -> int:
    return _HEADER.size + _HEADER.unpack_from(data, at)[4]


def decode_block(data: bytes, table: Frequencies, at: int = 0, checkpoint: int = 0) -> np.ndarray:
    """Symbols of the block at ``data[at:]``, from the given checkpoint on (0: from the start).

    Raises ``ValueError`` where the block's checksums do not match.
    """
    magic, n, lanes, n_points, size, body_crc, ids_crc = _HEADER.unpack_from(data, at)
    body = data[at + _HEADER.size:at + _HEADER.size + size]
    if magic != _MAGIC or len(body) != size or zlib.crc32(body) != body_crc:
        raise ValueError("damaged block")
    states = np.frombuffer(body, "<u8", lanes)
    skip = np.frombuffer(body, "<u4", n_points, lanes * 8)
    points = np.frombuffer(body, "<u8", n_points * lanes, lanes * 8 + n_points * 4).reshape(n_points, lanes)
    words = np.frombuffer(body, "<u4", offset=lanes * 8 * (1 + n_points) + n_points * 4).astype(np.uint64)
    state = (points[checkpoint - 1] if checkpoint else states).astype(np.uint64)
    pos = int(skip[checkpoint - 1]) if checkpoint else 0
    first = checkpoint * STEPS_PER_CHECKPOINT
    out = np.empty(max(0, n - first * lanes), np.uint32)
    mask = np.uint64((1 << SCALE) - 1)
    for a in range(0, len(out), lanes):
        x = state[:len(out) - a]
        slot = x & mask
        s = table.symbol[slot]
        out[a:a + lanes] = s
        x = table.freq[s] * (x >> np.uint64(SCALE)) + slot - table.start[s]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[pos:pos + len(low)]
        pos += len(low)
        state[:len(x)] = x
    if not checkpoint and zlib.crc32(out.astype("<u4").tobytes()) != ids_crc:
        raise ValueError("decoded symbols do not match their checksum")
    return out
