"""Vector distance metrics, and their mappings into Euclidean space for search."""

from dataclasses import dataclass

import numpy as np

from semblance.functions.vectors import COSINE_TOLERANCE

# Single-precision error bounds: the relative rounding error of one operation, and the underflow error in a sum.
FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
FLOAT32_UNDERFLOW = 1e-35


@dataclass(frozen=True)
class Euclidean:
    """Euclidean (L2) distance. Distances under ``zero_below`` are treated as 0, so those rows tie."""

    zero_below: float = 0.0

    def points(self, vectors: np.ndarray, asking: bool = False) -> np.ndarray:
        """Map vectors to points whose Euclidean distances rank query-row pairs in the same order as this metric."""
        return vectors

    def point_radius(self, distance: np.ndarray | float) -> np.ndarray:
        """Return an upper bound on the Euclidean distance between the points of two vectors ``distance`` apart."""
        return distance + self.zero_below

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute row-wise distances in double precision."""
        difference = np.subtract(left, right, dtype=np.float64)
        distance = np.sqrt(row_dots(difference, difference))
        return np.where(distance < self.zero_below, 0.0, distance)


@dataclass(frozen=True)
class Cosine:
    """Cosine distance (1 minus cosine similarity). An all-zero vector is at distance 1 from every vector."""

    zero_below: float = COSINE_TOLERANCE

    def points(self, vectors: np.ndarray, asking: bool = False) -> np.ndarray:
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
        # Two extra dimensions make all-zero queries and all-zero rows orthogonal to everything they are compared with.
        points = np.zeros((len(vectors), vectors.shape[1] + 2), np.float32)
        np.multiply(
            vectors, 1 / np.where(norms > 0, norms, 1.0)[:, None], out=points[:, 2:]
        )
        points[:, int(asking)] = norms == 0
        return points

    def point_radius(self, distance: np.ndarray | float) -> np.ndarray:
        return np.sqrt(2 * (distance + self.zero_below)) + 4 * FLOAT32_EPSILON

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left.astype(np.float64)
        right = right.astype(np.float64)
        dot = row_dots(left, right)
        squared_norm_product = row_dots(left, left) * row_dots(right, right)
        # Dividing before taking the square root keeps scalar multiples of a vector exactly tied.
        cosine = np.sign(dot) * np.sqrt(
            dot * dot / np.where(squared_norm_product > 0, squared_norm_product, 1.0)
        )
        return np.where(1 - cosine < self.zero_below, 0.0, np.minimum(1 - cosine, 2.0))


Metric = Euclidean | Cosine


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
