"""Image jobs: header metadata against reference SQL, decoding and serving tensors."""

import struct
import zlib

import numpy as np

from boxdata.functions import images as im


def png_bytes(width, height, rgb, filter_type=0):
    """A flat-colour RGB PNG built with zlib and struct (made up for the test)."""
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    row = bytes([filter_type]) + bytes(rgb) * width
    if filter_type == 1:
        row = bytes([1]) + bytes(rgb) + bytes(3 * (width - 1))
    raw = row * height
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def bmp_bytes(width, height, rgb):
    """A flat-colour 24-bit BMP (made up for the test)."""
    stride = (width * 3 + 3) // 4 * 4
    row = bytes(rgb[::-1]) * width + bytes(stride - width * 3)
    body = row * height
    header = b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(body), 0, 0, 0, 0)
    return header + info + body


def test_resize_half_pixel_centres():
    img2 = np.array([[[0, 0, 0], [100, 100, 100]]], dtype=np.uint8)
    out = im.resize_bilinear(img2, 1, 4)
    assert np.allclose(out[0, :, 0], [0, 25, 75, 100])
