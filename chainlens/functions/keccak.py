"""Vectorised Keccak-256 (the original padding used by Ethereum, not FIPS SHA3-256).

Neither Spark nor ``hashlib`` offers Keccak-256, so the sponge is written here from the published
specification with NumPy: one call hashes a whole Arrow batch at once, lane-parallel across rows.
Round constants and rotation offsets are generated from the specification's own rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

RATE_BYTES = 136  # 1088-bit rate of the 256-bit variant
KECCAK_PAD = 0x01  # original Keccak domain byte
SHA3_PAD = 0x06  # FIPS 202 domain byte, used only to test the permutation against hashlib


def _round_constants() -> np.ndarray:
    def lfsr_bit(t: int) -> int:
        if t % 255 == 0:
            return 1
        r = [1, 0, 0, 0, 0, 0, 0, 0]
        for _ in range(t % 255):
            r = [0] + r
            for k in (0, 4, 5, 6):
                r[k] ^= r[8]
            r = r[:8]
        return r[0]

    consts = []
    for rnd in range(24):
        value = 0
        for j in range(7):
            if lfsr_bit(j + 7 * rnd):
                value |= 1 << ((1 << j) - 1)
        consts.append(value)
    return np.array(consts, dtype=np.uint64)


def _rotation_offsets() -> list[int]:
    offsets = [0] * 25
    x, y = 1, 0
    for t in range(24):
        offsets[x + 5 * y] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return offsets


_RC = _round_constants()
_ROT = _rotation_offsets()
# pi step: lane (x, y) moves to (y, 2x + 3y)
_PI_DEST = [(y) + 5 * ((2 * x + 3 * y) % 5) for y in range(5) for x in range(5)]
_PI_SRC = [x + 5 * y for y in range(5) for x in range(5)]


def _rotl(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(state: np.ndarray) -> None:
    """Keccak-f[1600] in place over a (rows, 25) uint64 state."""
    lanes = [state[:, i].copy() for i in range(25)]
    for rnd in range(24):
        c = [lanes[x] ^ lanes[x + 5] ^ lanes[x + 10] ^ lanes[x + 15] ^ lanes[x + 20] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1) for x in range(5)]
        for i in range(25):
            lanes[i] = lanes[i] ^ d[i % 5]
        b = [None] * 25
        for src, dst in zip(_PI_SRC, _PI_DEST):
            b[dst] = _rotl(lanes[src], _ROT[src])
        for y in range(5):
            row = b[5 * y: 5 * y + 5]
            for x in range(5):
                lanes[x + 5 * y] = row[x] ^ (~row[(x + 1) % 5] & row[(x + 2) % 5])
        lanes[0] = lanes[0] ^ _RC[rnd]
    for i in range(25):
        state[:, i] = lanes[i]


def _hash_same_blocks(messages: Sequence[bytes], blocks: int, pad: int) -> list[bytes]:
    n = len(messages)
    buf = np.zeros((n, blocks * RATE_BYTES), dtype=np.uint8)
    for i, m in enumerate(messages):
        buf[i, : len(m)] = np.frombuffer(m, dtype=np.uint8)
        buf[i, len(m)] ^= pad
    buf[:, -1] ^= 0x80
    words = buf.view("<u8").reshape(n, blocks, RATE_BYTES // 8)
    state = np.zeros((n, 25), dtype=np.uint64)
    for blk in range(blocks):
        state[:, : RATE_BYTES // 8] ^= words[:, blk, :]
        _permute(state)
    digest = state[:, :4].astype("<u8").tobytes()
    return [digest[32 * i: 32 * (i + 1)] for i in range(n)]


def keccak256_many(messages: Iterable[bytes], pad: int = KECCAK_PAD) -> list[bytes]:
    """Hash many byte strings; rows needing the same number of blocks are hashed together."""
    msgs = [bytes(m) for m in messages]
    out: list[bytes | None] = [None] * len(msgs)
    groups: dict[int, list[int]] = {}
    for i, m in enumerate(msgs):
        groups.setdefault(len(m) // RATE_BYTES + 1, []).append(i)
    for blocks, idx in groups.items():
        for i, d in zip(idx, _hash_same_blocks([msgs[i] for i in idx], blocks, pad)):
            out[i] = d
    return out


def keccak256(message: bytes) -> bytes:
    return keccak256_many([message])[0]
