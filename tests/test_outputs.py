"""Scores of any size, images with odd layouts, empty exports, and upserts of deployments."""

from __future__ import annotations

import os
import shutil
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxdata.functions import images as codec
from boxdata.plans import status

BOX = "xmin double, ymin double, xmax double, ymax double"


def png(rows: np.ndarray, width: int, depth: int, kind: int, palette: bytes = b"") -> bytes:
    """A PNG from packed rows, each with its filter byte."""
    def chunk(name: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))
    head = struct.pack(">IIBBBBB", width, len(rows), depth, kind, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + (chunk(b"PLTE", palette) if palette else b"")
            + chunk(b"IDAT", zlib.compress(rows.tobytes())) + chunk(b"IEND", b""))


def test_deployments_are_upserted(spark, sf_small, tmp_path):
    """Two runs, each with half of the deployments, keep the versions of both."""
    os.mkdir(tmp_path / "in")
    shutil.copyfile(os.path.join(sf_small, "status_updates.parquet"), tmp_path / "in/status_updates.parquet")
    every = spark.read.parquet(os.path.join(sf_small, "deployments.parquet"))
    for half in (0, 1):
        every.where(F.col("version_id") % 2 == half).write.mode("overwrite").parquet(str(tmp_path / "in/deployments.parquet"))
        got = status.record_deployment(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    want = status.record_deployment(spark, sf_small).collect()
    assert sorted(map(str, got)) == sorted(map(str, want))


def filtered(pixels: np.ndarray, kinds: list[int]) -> np.ndarray:
    """Rows of whole pixels with their filter byte, each byte filtered by itself."""
    h, w, bpp = pixels.shape
    at = lambda y, x, c: int(pixels[y, x, c]) if y >= 0 and x >= 0 else 0
    out = np.zeros((h, 1 + w * bpp), np.uint8)
    for y, x, c in np.ndindex(h, w, bpp):
        a, b, d = at(y, x - 1, c), at(y - 1, x, c), at(y - 1, x - 1, c)
        near = min((a, b, d), key=lambda v: abs(a + b - d - v))
        out[y, 0] = kinds[y % len(kinds)]
        out[y, 1 + x * bpp + c] = (at(y, x, c) - [0, a, b, (a + b) // 2, near][out[y, 0]]) % 256
    return out


@pytest.mark.parametrize("kinds", [[0, 1, 2], [4], [3, 4, 1, 0, 2, 4, 3]])
def test_filtered_and_interlaced_png(kinds):
    pixels = np.random.default_rng(3).integers(0, 256, (11, 9, 3)).astype(np.uint8)
    assert (codec.decode(png(filtered(pixels, kinds), 9, 8, 2)) == pixels).all()
    passes = [filtered(pixels[y::dy, x::dx], kinds) for x, y, dx, dy in codec.INTERLACED]
    head = struct.pack(">IIBBBBB", 9, 11, 8, 2, 0, 0, 1)
    body = zlib.compress(b"".join(p.tobytes() for p in passes))
    data = b"\x89PNG\r\n\x1a\n" + b"".join(struct.pack(">I", len(b)) + k + b + bytes(4)
                                          for k, b in ((b"IHDR", head), (b"IDAT", body), (b"IEND", b"")))
    assert (codec.decode(data) == pixels).all()


def test_palette_bmp():
    palette = bytes([0, 0, 255, 0, 0, 255, 0, 0])  # red and green, as blue, green, red and a filler
    head = struct.pack("<IiiHHIIiiII", 40, 3, 2, 1, 1, 0, 8, 0, 0, 2, 0)
    rows = bytes([0b01000000, 0, 0, 0, 0b10100000, 0, 0, 0])  # the lower row first
    data = b"BM" + struct.pack("<IHHI", 70, 0, 0, 62) + head + palette + rows
    red, green = [255, 0, 0], [0, 255, 0]
    assert codec.decode(data).tolist() == [[green, red, green], [red, green, red]]
