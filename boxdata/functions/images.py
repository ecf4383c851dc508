"""Image headers as Spark expressions, and PNG/BMP decoding plus resizing in NumPy.

Header checks run JVM-side on the binary column (no Python): a PNG is
readable when it has the signature, an ``IHDR`` chunk and ends with the
``IEND`` chunk; a BMP when its stored file size equals the byte length.
Decoding is a per-image helper used inside Arrow batches.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

PNG_SIGNATURE_HEX = "89504E470D0A1A0A"
PNG_IEND_HEX = "0000000049454E44AE426082"  # empty IEND chunk with its CRC


def _byte(content: Column, pos: int) -> Column:
    """Unsigned byte at 1-based position ``pos``."""
    return F.conv(F.hex(F.substring(content, pos, 1)), 16, 10).cast("long")


def _be32(content: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(content, pos, 4)), 16, 10).cast("long")


def _le32(content: Column, pos: int) -> Column:
    return (_byte(content, pos) + _byte(content, pos + 1) * 256
            + _byte(content, pos + 2) * 65536 + _byte(content, pos + 3) * 16777216)


def _signed(v: Column) -> Column:
    return F.when(v >= 2 ** 31, v - 2 ** 32).otherwise(v)


def header(content: Column, jpeg: Column | None = None) -> Column:
    """Struct ``(format, width, height, problem)``; ``problem`` is null, 'empty' or 'unreadable'.

    PNG and BMP files are read here. ``jpeg`` is the ``(height, width)`` of
    files that are JPEG, see :func:`boxdata.operators.images.jpeg_frame`.
    """
    n = F.octet_length(content)
    is_png = (n >= 57) & (F.hex(F.substring(content, 1, 8)) == PNG_SIGNATURE_HEX) & \
        (F.hex(F.substring(content, 13, 4)) == "49484452") & \
        (F.hex(F.substring(content, -12, 12)) == PNG_IEND_HEX)
    is_bmp = (n >= 26) & (F.hex(F.substring(content, 1, 2)) == "424D") & (_le32(content, 3) == n)
    fmt = F.when(is_png, F.lit("PNG")).when(is_bmp, F.lit("BMP"))
    width = F.when(is_png, _be32(content, 17)).when(is_bmp, F.abs(_signed(_le32(content, 19))))
    height = F.when(is_png, _be32(content, 21)).when(is_bmp, F.abs(_signed(_le32(content, 23))))
    if jpeg is not None:
        fmt = F.coalesce(fmt, F.when(jpeg.isNotNull(), F.lit("JPEG")))
        height, width = F.coalesce(height, jpeg["height"].cast("long")), F.coalesce(width, jpeg["width"].cast("long"))
    problem = (F.when(content.isNull(), F.lit("missing")).when(n == 0, F.lit("empty"))
               .when(fmt.isNull(), F.lit("unreadable")))
    return F.struct(fmt.alias("format"), width.alias("width"), height.alias("height"),
                    problem.alias("problem"))


# --- decoding (per image, inside Arrow batches) ------------------------------------

def _png_chunks(data: bytes):
    i = 8
    while i + 8 <= len(data):
        (length,) = struct.unpack(">I", data[i:i + 4])
        kind = data[i + 4:i + 8]
        yield kind, data[i + 8:i + 8 + length]
        i += 12 + length


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the row filters of ``height`` rows of ``stride`` bytes, each after its filter's number."""
    rows = raw[:height * (stride + 1)].reshape(height, stride + 1)
    kinds = rows[:, 0]
    if (kinds > 2).any():
        return _unfilter_diagonals(rows[:, 1:].reshape(height, -1, bpp), kinds).reshape(height, stride)
    out = np.zeros((height + 1, stride), dtype=np.uint8)
    for y in range(height):
        line = rows[y, 1:]
        if kinds[y] == 1:
            line = line.reshape(-1, bpp).cumsum(0, dtype=np.uint8).ravel()
        out[y + 1] = line + out[y] if kinds[y] == 2 else line
    return out[1:]


def _unfilter_diagonals(pixels: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Undo any filters one diagonal at a time: a pixel needs only those left of it and above."""
    height, width, bpp = pixels.shape
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)  # with a zero row above and column left
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left,
                           np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y][:, None], [np.zeros_like(left), left, up, (left + up) // 2, nearest])
        out[y + 1, x + 1] = (pixels[y, x] + guess) & 0xFF
    return out[1:, 1:].astype(np.uint8)


# First column and row, and the steps to the next ones, of the seven passes of an interlaced PNG.
INTERLACED = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _low_depth(packed: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Values of under eight bits, several in a byte, the first in the high bits."""
    bits = np.unpackbits(packed, axis=1)[:, :width * depth].reshape(len(packed), width, depth)
    return (bits << np.arange(depth - 1, -1, -1, dtype=np.uint8)).sum(2, dtype=np.uint8)


def decode_png(data: bytes) -> np.ndarray:
    """Decode a PNG to an (h, w, 3) uint8 RGB array."""
    ihdr, idat, palette = None, [], None
    for kind, body in _png_chunks(data):
        if kind == b"IHDR":
            ihdr = struct.unpack(">IIBBBBB", body[:13])
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
    width, height, depth, ctype, _, _, interlace = ihdr
    if depth not in (1, 2, 4, 8, 16):
        raise ValueError("unsupported PNG layout")
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[ctype]
    bpp = max(1, channels * depth // 8)
    raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    pix = np.zeros((height, width, channels), dtype=np.uint8)
    for x0, y0, dx, dy in INTERLACED if interlace else [(0, 0, 1, 1)]:
        w, h = -(-(width - x0) // dx), -(-(height - y0) // dy)
        if w < 1 or h < 1:
            continue
        stride = (w * channels * depth + 7) // 8
        part = _unfilter(raw, h, stride, bpp)
        raw = raw[h * (stride + 1):]
        if depth == 16:
            part = part[:, ::2]
        elif depth < 8:
            part = _low_depth(part, w, depth)
        pix[y0::dy, x0::dx] = part.reshape(h, w, channels)
    if ctype == 3:
        return palette[pix[:, :, 0]]
    if depth < 8:
        pix = pix * np.uint8(255 // (2 ** depth - 1))
    if channels in (1, 2):
        return np.repeat(pix[:, :, :1], 3, axis=2)
    return pix[:, :, :3]


def decode_bmp(data: bytes) -> np.ndarray:
    """Decode an uncompressed BMP of 24 or 32 bits, or with a palette, to an (h, w, 3) uint8 RGB array."""
    offset, header = struct.unpack("<II", data[10:18])
    width, height = struct.unpack("<ii", data[18:26])
    bits, compression = struct.unpack("<HI", data[28:34])
    if bits not in (1, 4, 8, 24, 32) or compression not in (0, 3):
        raise ValueError("unsupported BMP layout")
    stride = (width * bits + 31) // 32 * 4
    h = abs(height)
    body = np.frombuffer(data[offset:offset + stride * h], dtype=np.uint8).reshape(h, stride)
    if bits > 8:
        pix = body[:, : width * bits // 8].reshape(h, width, bits // 8)[:, :, 2::-1]
    else:
        colours = (offset - 14 - header) // 4
        palette = np.frombuffer(data[14 + header:14 + header + 4 * colours], dtype=np.uint8).reshape(-1, 4)
        pix = palette[_low_depth(body, width, bits)][:, :, 2::-1]
    return pix[::-1] if height > 0 else pix


def decode(data: bytes) -> np.ndarray:
    if data[:8] == bytes.fromhex(PNG_SIGNATURE_HEX):
        return decode_png(data)
    if data[:2] == b"BM":
        return decode_bmp(data)
    raise ValueError("not a PNG or BMP image")


def try_decode(data: bytes) -> tuple[np.ndarray | None, str | None]:
    """The decoded image, or why it cannot be decoded."""
    try:
        return decode(data), None
    except (ValueError, TypeError, IndexError, KeyError, zlib.error, struct.error) as error:
        return None, f"undecodable: {error}"


def _axis(out_size: int, in_size: int):
    scale = in_size / out_size
    src = (np.arange(out_size, dtype=np.float64) + 0.5) * scale - 0.5
    floor = np.floor(src)
    lower = np.clip(floor, 0, in_size - 1).astype(np.int64)
    upper = np.clip(np.ceil(src), 0, in_size - 1).astype(np.int64)
    return lower, upper, (src - floor).astype(np.float32)


def resize_bilinear(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres and no antialiasing, in float32.

    Each source row in use is stretched once; the rows of the result lie between two of them.
    """
    y0, y1, fy = _axis(height, img.shape[0])
    x0, x1, fx = _axis(width, img.shape[1])
    used, place = np.unique(np.concatenate([y0, y1]), return_inverse=True)
    rows = img[used]
    flat = len(used), width * img.shape[2]
    left, right = (rows.take(x, axis=1).reshape(flat).astype(np.float32) for x in (x0, x1))
    lines = left + (right - left) * fx.repeat(img.shape[2])
    top, out = lines[place[:height]], lines[place[height:]]
    out -= top
    out *= fy[:, None]
    out += top
    return out.reshape(height, width, -1)


def serving_tensor(img: np.ndarray, size: int = 224) -> np.ndarray:
    """A decoded image resized and scaled by v / 127 - 1, flattened in row, column, channel order."""
    resized = resize_bilinear(img, size, size)
    resized /= np.float32(127.0)
    resized -= np.float32(1.0)
    return resized.ravel()
