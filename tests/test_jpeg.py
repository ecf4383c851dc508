"""Pixel sizes of JPEG files; the files are made up for the test."""

from __future__ import annotations

import struct

from boxdata.functions.jpeg import frame_size
from tests.test_images import png_bytes


def segment(kind: int, body: bytes) -> bytes:
    return bytes([0xFF, kind]) + struct.pack(">H", len(body) + 2) + body


def jpeg(height: int, width: int, frame: int = 0xC0, before: bytes = b"") -> bytes:
    """The segments of a JPEG with one component, around data that means nothing."""
    return (b"\xff\xd8" + before + segment(frame, struct.pack(">BHHB", 8, height, width, 1) + b"\1\x11\0")
            + segment(0xDA, b"\1\1\0\0\x3f\0") + b"\0\x12\xff\0\x34" + b"\xff\xd9")


def test_frame_size():
    thumbnail = segment(0xE1, b"Exif\0\0" + jpeg(12, 16))
    for data in (jpeg(300, 4000), jpeg(300, 4000, 0xC2), jpeg(300, 4000, 0xC1, thumbnail * 3),
                 jpeg(300, 4000, before=b"\xff\xff" + segment(0xC4, bytes(17)) + b"\xff\x01" + segment(0xFE, b"\xff\xc0" * 30000)),
                 jpeg(300, 4000) + b"more after the end"):
        assert frame_size(data) == (300, 4000)
    whole = jpeg(300, 4000, before=thumbnail)
    assert not any(frame_size(whole[:n]) for n in range(len(whole)))
    assert frame_size(jpeg(0, 7)) is frame_size(b"\xff\xd8\xff\xd9") is frame_size(png_bytes(4, 4, (1, 2, 3))) is None
