"""Column expressions for greyscale pixel values."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from semblance.layout import MAX_GREY, IMAGE_SIZE


def scale_pixels(pixels: Column | str, divisor: float = MAX_GREY) -> Column:
    """Scale pixel values to floats from 0 to 1."""
    return F.transform(pixels, lambda value: (value / float(divisor)).cast("float"))


def reshape_image(
    values: Column | str, height: int = IMAGE_SIZE, width: int = IMAGE_SIZE
) -> Column:
    """Reshape a row-major array into an array of rows. This is the inverse of ``flatten``."""
    return F.array(*[F.slice(values, row * width + 1, width) for row in range(height)])


def unsigned_bytes(content: Column | str) -> Column:
    """Unpack a non-null binary value into an array of integers from 0 to 255."""

    @F.arrow_udf("array<smallint>")
    def unpack(column: pa.Array) -> pa.Array:
        values = column.to_pylist()
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(values), np.uint8).astype(np.int16)
        )

    return unpack(content)
