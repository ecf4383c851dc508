"""The pixel size of a JPEG file, read from its frame header."""

from __future__ import annotations

#: Markers that start a frame: C0 to CF without the Huffman (C4), reserved (C8) and arithmetic (CC) tables.
FRAMES = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
#: Markers without a length: TEM, RST0 to RST7, SOI.
BARE = frozenset([0x01, *range(0xD0, 0xD9)])


def frame_size(data: bytes) -> tuple[int, int] | None:
    """``(height, width)`` of the image itself, or None if this is no whole JPEG file.

    Segments are skipped by their length, so a thumbnail inside one is never
    taken for the image. An orientation note does not swap the sides. A file
    without an end marker after its frame header is cut off.
    """
    at, end = 2, len(data)
    if data[:2] != b"\xff\xd8":
        return None
    while at + 4 <= end and data[at] == 0xFF:
        kind = data[at + 1]
        if kind == 0xFF:  # a fill byte
            at += 1
        elif kind in BARE:
            at += 2
        elif kind in FRAMES and at + 9 <= end:
            height, width = int.from_bytes(data[at + 5:at + 7]), int.from_bytes(data[at + 7:at + 9])
            whole = data.rfind(b"\xff\xd9", at + 9) > 0
            return (height, width) if whole and height and width else None
        elif kind in (0xD9, 0xDA):  # the image ends or its data begins
            return None
        else:
            at += 2 + int.from_bytes(data[at + 2:at + 4])
    return None
