"""Minimal protobuf wire-format codecs for training examples and evaluation events.

Field numbers (public message definitions):

* ``Example.features`` = 1; ``Features.feature`` = 1 (map entries: key = 1,
  value = 2); ``Feature``: ``bytes_list`` = 1, ``float_list`` = 2,
  ``int64_list`` = 3, each holding its values in field 1.
* ``Event``: ``wall_time`` = 1 (double), ``step`` = 2 (int64),
  ``file_version`` = 3, ``summary`` = 5; ``Summary.value`` = 1;
  ``Summary.Value``: ``tag`` = 1, ``simple_value`` = 2 (float).
"""

from __future__ import annotations

import struct

VARINT, FIXED64, LENGTH, FIXED32 = 0, 1, 2, 5


def varint(n: int) -> bytes:
    if n < 0:
        n += 1 << 64
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return varint((field << 3) | wire)


def _ld(field: int, body: bytes) -> bytes:
    return _key(field, LENGTH) + varint(len(body)) + body


def read_varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, i
        shift += 7


def fields(buf: bytes):
    """Yield ``(field, wire, value)``; length-delimited values are bytes."""
    i, n = 0, len(buf)
    while i < n:
        k, i = read_varint(buf, i)
        field, wire = k >> 3, k & 7
        if wire == VARINT:
            v, i = read_varint(buf, i)
        elif wire == FIXED64:
            v, i = buf[i:i + 8], i + 8
        elif wire == LENGTH:
            ln, i = read_varint(buf, i)
            v, i = buf[i:i + ln], i + ln
        elif wire == FIXED32:
            v, i = buf[i:i + 4], i + 4
        else:
            raise ValueError(f"unsupported wire type {wire}")
        if i > n:
            raise ValueError("truncated message")
        yield field, wire, v


# --- Example ------------------------------------------------------------------

def feature_bytes(values) -> bytes:
    return _ld(1, b"".join(_ld(1, v) for v in values))


def feature_floats(values) -> bytes:
    packed = struct.pack(f"<{len(values)}f", *values)
    return _ld(2, _ld(1, packed) if values else b"")


def feature_ints(values) -> bytes:
    packed = b"".join(varint(int(v)) for v in values)
    return _ld(3, _ld(1, packed) if values else b"")


def example(features: dict[str, bytes]) -> bytes:
    """Serialize an Example from encoded ``Feature`` messages keyed by name (sorted keys)."""
    entries = b"".join(_ld(1, _ld(1, k.encode()) + _ld(2, v)) for k, v in sorted(features.items()))
    return _ld(1, entries)


def _decode_feature(buf: bytes):
    for field, _wire, body in fields(buf):
        if field == 1:
            return "bytes", [v for f, _w, v in fields(body) if f == 1]
        if field == 2:
            vals = []
            for f, w, v in fields(body):
                if f != 1:
                    continue
                if w == LENGTH:
                    vals.extend(struct.unpack(f"<{len(v) // 4}f", v))
                else:
                    vals.append(struct.unpack("<f", v)[0])
            return "float", vals
        if field == 3:
            vals = []
            for f, w, v in fields(body):
                if f != 1:
                    continue
                if w == LENGTH:
                    j = 0
                    while j < len(v):
                        x, j = read_varint(v, j)
                        vals.append(x - (1 << 64) if x >= 1 << 63 else x)
                else:
                    vals.append(v - (1 << 64) if v >= 1 << 63 else v)
            return "int64", vals
    return "empty", []


def parse_example(buf: bytes) -> dict[str, tuple[str, list]]:
    """Decode an Example into ``{name: (kind, values)}``."""
    out = {}
    for field, _w, feats in fields(buf):
        if field != 1:
            continue
        for f, _w2, entry in fields(feats):
            if f != 1:
                continue
            key, value = None, b""
            for ef, _ew, ev in fields(entry):
                if ef == 1:
                    key = ev.decode()
                elif ef == 2:
                    value = ev
            out[key] = _decode_feature(value)
    return out


# --- Event --------------------------------------------------------------------

def event(wall_time: float, step: int, values=None, file_version: str | None = None) -> bytes:
    """Serialize an Event; ``values`` is a list of (tag, simple_value or None), None for no summary."""
    out = _key(1, FIXED64) + struct.pack("<d", wall_time) + _key(2, VARINT) + varint(step)
    if file_version is not None:
        out += _ld(3, file_version.encode())
    if values is not None:
        summary = b""
        for tag, simple in values:
            body = _ld(1, tag.encode()) if tag is not None else b""
            if simple is not None:
                body += _key(2, FIXED32) + struct.pack("<f", simple)
            summary += _ld(1, body)
        out += _ld(5, summary)
    return out


def parse_event(buf: bytes) -> tuple[float, int, list | None]:
    """Decode an Event into ``(wall_time, step, values or None)``."""
    wall, step, values = 0.0, 0, None
    for field, _w, v in fields(buf):
        if field == 1:
            wall = struct.unpack("<d", v)[0]
        elif field == 2:
            step = v - (1 << 64) if v >= 1 << 63 else v
        elif field == 5:
            values = []
            for f, _w2, val in fields(v):
                if f != 1:
                    continue
                tag, simple = None, None
                for vf, _vw, vv in fields(val):
                    if vf == 1:
                        tag = vv.decode()
                    elif vf == 2:
                        simple = struct.unpack("<f", vv)[0]
                values.append((tag, simple))
    return wall, step, values
