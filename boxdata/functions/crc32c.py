"""CRC32C (Castagnoli) and the masked form used to frame training-record files.

Spark's ``crc32`` uses a different polynomial, so the checksum is computed
here. Short inputs use a table loop; long inputs (image bytes) are cut into
lanes whose CRCs are computed side by side with NumPy and then combined with
the GF(2) "append zeros" operator, so the Python loop runs over the lane
length rather than the whole input.
"""

from __future__ import annotations

import numpy as np

POLY = 0x82F63B78
MASK_DELTA = 0xA282EAD8


def _make_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ POLY if c & 1 else c >> 1
        table[i] = c
    return table


TABLE = _make_table()
_TABLE_LIST = [int(x) for x in TABLE]
LANE = 1024


def _raw_small(data: bytes, crc: int) -> int:
    t = _TABLE_LIST
    for b in data:
        crc = t[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc


def _zeros_operator(n_bytes: int) -> list[int]:
    """Columns of the linear map 'append n zero bytes' on a raw (zero-init) CRC register."""
    cols = []
    for bit in range(32):
        cols.append(_raw_small(bytes(n_bytes), 1 << bit))
    return cols


def _apply(cols: np.ndarray, v: np.ndarray) -> np.ndarray:
    out = np.zeros_like(v)
    for bit in range(32):
        out ^= np.where((v >> np.uint32(bit)) & np.uint32(1), cols[bit], np.uint32(0)).astype(np.uint32)
    return out


_LANE_OPS: dict[int, np.ndarray] = {}


def _lane_op(n: int) -> np.ndarray:
    if n not in _LANE_OPS:
        _LANE_OPS[n] = np.array(_zeros_operator(n), dtype=np.uint32)
    return _LANE_OPS[n]


def _compose(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Operator of applying ``a`` then ``b``."""
    return _apply(b, a)


def crc32c(data: bytes) -> int:
    """CRC32C of ``data`` (initial value and final xor 0xFFFFFFFF)."""
    n = len(data)
    if n < 4 * LANE:
        return _raw_small(data, 0xFFFFFFFF) ^ 0xFFFFFFFF
    head = n % LANE
    crc = _raw_small(data[:head], 0xFFFFFFFF)
    lanes = np.frombuffer(data, dtype=np.uint8, offset=head).reshape(-1, LANE)
    regs = np.zeros(lanes.shape[0], dtype=np.uint32)
    for i in range(LANE):
        regs = TABLE[(regs ^ lanes[:, i]) & 0xFF] ^ (regs >> np.uint32(8))
    # Fold the head CRC into the first lane, then combine lanes pairwise.
    op = _lane_op(LANE)
    regs[0] ^= _apply(op, np.array([crc], dtype=np.uint32))[0]
    while len(regs) > 1:
        if len(regs) % 2:
            # Leading zero bytes leave a zero-initialised register unchanged.
            regs = np.concatenate([np.zeros(1, dtype=np.uint32), regs])
        left, right = regs[0::2], regs[1::2]
        regs = _apply(op, left) ^ right
        op = _compose(op, op)
    return int(regs[0]) ^ 0xFFFFFFFF


def masked(crc: int) -> int:
    """The record-file mask: rotate right by 15 bits and add a constant, modulo 2**32."""
    return ((((crc >> 15) | (crc << 17)) & 0xFFFFFFFF) + MASK_DELTA) & 0xFFFFFFFF
