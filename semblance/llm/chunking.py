"""Content-defined text chunking using a gear hash with normalised chunk sizes (FastCDC, Xia et al. 2016).

A boundary depends only on the few bytes before it, so an edit only affects nearby boundaries.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from semblance.llm.buffers import deterministic_uint64s

# The hash width in bits is also the rolling window size in bytes, since each byte shifts the hash by one bit.
_WINDOW = 16
_GEAR = deterministic_uint64s("gear", 256).astype(np.uint16)


@dataclass(frozen=True)
class Chunker:
    """Splits UTF-8 text into chunks at character boundaries.

    Chunks range from a quarter to four times ``typical`` bytes. The last chunk of a text may be shorter.
    """

    typical: int

    def __post_init__(self) -> None:
        if not 4 * _WINDOW <= self.typical <= 1 << _WINDOW - 2:
            raise ValueError(
                f"the typical chunk must have from {4 * _WINDOW} to {1 << _WINDOW - 2} bytes"
            )

    def cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Chunk all texts in a buffer, returning the chunks' byte offsets and each text's offsets into the chunks."""
        hashes = gear_hashes(data)
        is_char_end = np.append(data[1:] & 0xC0 != 0x80, True)
        # Normalise chunk sizes by using a strict hash threshold before the target size and a loose one after it.
        strict_matches, loose_matches = (
            (
                (hashes < int(factor * (1 << _WINDOW) / self.typical)) & is_char_end
            ).tobytes()
            for factor in (0.5, 2)
        )
        min_size = self.typical // 4
        target_size = self.typical
        max_size = 4 * self.typical
        char_ends = is_char_end.tobytes()
        boundaries = [0]
        text_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            while start < end:
                boundary = (
                    strict_matches.find(1, start + min_size - 1, start + target_size)
                    + 1
                    or loose_matches.find(1, start + target_size, start + max_size) + 1
                    or char_ends.rfind(1, start, start + max_size) + 1
                    or start + max_size
                )
                boundaries.append(start := min(boundary, end))
            text_offsets.append(len(boundaries) - 1)
        return np.array(boundaries), np.array(text_offsets)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = (hash << 1) + gear[byte]`` at every byte, vectorised by doubling the span."""
    hashes, span = _GEAR.take(data), 1
    while span < _WINDOW:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes
