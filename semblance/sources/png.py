"""Column functions for encoding and decoding lossless 8-bit greyscale PNG files."""

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from semblance.functions.arrow import to_lists, to_matrix
from semblance.layout import IMAGE_SIZE

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_FILTER_TYPES = 5


def encode_png(
    pixels: Column | str,
    height: int = IMAGE_SIZE,
    width: int = IMAGE_SIZE,
    abreast: int = 1,
) -> Column:
    """Encode a row-major image as a PNG, or tile ``abreast`` concatenated images horizontally into one PNG."""
    header = _encode_header(height, abreast * width)
    trailer = _encode_chunk(b"IEND", b"")

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        images = (
            to_matrix(column, np.uint8)
            .reshape(len(column), abreast, height, width)
            .swapaxes(1, 2)
        )
        scanlines = np.pad(
            images.reshape(len(column), height, abreast * width),
            ((0, 0), (0, 0), (1, 0)),
        )
        return pa.array(
            [
                header + _encode_chunk(b"IDAT", zlib.compress(lines)) + trailer
                for lines in scanlines
            ],
            pa.binary(),
        )

    return encode(pixels)


def decode_png(
    content: Column | str, height: int = IMAGE_SIZE, width: int = IMAGE_SIZE
) -> Column:
    """Decode a PNG file into row-major greyscale values.

    Returns null unless the file is a complete, 8-bit greyscale, non-interlaced PNG of the given size with valid CRCs.
    """
    header = _encode_header(height, width)

    @F.arrow_udf("array<smallint>")
    def decode(column: pa.Array) -> pa.Array:
        scanlines = [
            _decompress_scanlines(png_bytes or b"", header, height, width)
            for png_bytes in column.to_pylist()
        ]
        is_valid = np.array([lines is not None for lines in scanlines], bool)
        filtered = np.frombuffer(b"".join(filter(None, scanlines)), np.uint8).reshape(
            -1, height, width + 1
        )
        return to_lists(_unfilter(filtered)).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when invalid files are filtered out.
    return decode.asNondeterministic()(content)


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _encode_header(height: int, width: int) -> bytes:
    return _SIGNATURE + _encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    )


def _decompress_scanlines(
    png_bytes: bytes, header: bytes, height: int, width: int
) -> bytes | None:
    """Return the decompressed scanlines, each prefixed with its filter type, or None if the file is invalid."""
    if not png_bytes.startswith(header):
        return None
    offset = len(header)
    chunk_type = b""
    idat_chunks = []
    while chunk_type != b"IEND":
        end = offset + 8 + int.from_bytes(png_bytes[offset : offset + 4], "big")
        body = png_bytes[offset + 4 : end]
        if png_bytes[end : end + 4] != zlib.crc32(body).to_bytes(4, "big"):
            return None
        offset, chunk_type = end + 4, body[:4]
        if chunk_type == b"IDAT":
            idat_chunks.append(body[4:])
    size = height * (width + 1)
    decompressor = zlib.decompressobj()
    try:
        lines = decompressor.decompress(b"".join(idat_chunks), size + 1)
    except zlib.error:
        return None
    return (
        lines
        if decompressor.eof
        and len(lines) == size
        and max(lines[:: width + 1]) < _FILTER_TYPES
        else None
    )


def _unfilter(scanlines: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters for a batch of images.

    A pixel is predicted from its left, upper and upper-left neighbours, so each anti-diagonal is one vectorized step.
    """
    count, height, width = scanlines[:, :, 1:].shape
    lines = np.ascontiguousarray(scanlines.transpose(1, 2, 0))
    pixels = np.zeros((height + 1, width + 1, count), np.int16)
    for diagonal in range(height + width - 1):
        row = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        column = diagonal - row
        left = pixels[row + 1, column]
        up = pixels[row, column + 1]
        up_left = pixels[row, column]
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            (dist_left <= dist_up) & (dist_left <= dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        filters = lines[row, 0]
        predicted = (
            (filters == 1) * left
            + (filters == 2) * up
            + (filters == 3) * ((left + up) >> 1)
            + (filters == 4) * paeth
        )
        pixels[row + 1, column + 1] = (lines[row, column + 1] + predicted) & 0xFF
    return pixels[1:, 1:].transpose(2, 0, 1).reshape(count, height * width)
