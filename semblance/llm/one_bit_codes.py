"""One-bit quantization of vector blocks with random rotation (RaBitQ, Gao and Long 2024), for use inside tasks.

Each vector's residual from the block centroid is randomly rotated, and only the sign bits are kept. Together with three
scalars, they give an unbiased estimate of any inner product and an error bound. A vector is read and scored exactly
only if, within that bound, it could be in a query's top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "ids binary, points binary, centre binary, codes binary, scalars binary, radius double, seed long"

_ESTIMATES_PER_BATCH = 1 << 18
_PRODUCTS_PER_BATCH = 1 << 17
_SIGNS_OF_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)


def quantize(ids: np.ndarray, vectors: np.ndarray, min_bits: int, seed: int) -> dict:
    """Encode vectors sorted by id as a ``BLOCK_SCHEMA`` row. The original vectors are stored in their input dtype."""
    points = vectors.astype(np.float64)
    centroid = points.mean(axis=0)
    directions, norms = _normalize_residuals(points - centroid)
    bits = 64 * math.ceil(max(points.shape[1], min_bits) / 64)
    rotated = directions @ _random_rotation(points.shape[1], bits, seed)
    # The cosine between a direction and its code (about 0.8) debiases the estimate and determines its error.
    cosines = np.where(norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(bits), 1)
    errors = norms * np.sqrt(np.maximum(1 / cosines**2 - 1, 0) / (bits - 1))
    scalars = np.stack(
        [norms / (cosines * math.sqrt(bits)), (points - centroid) @ centroid, errors]
    )
    arrays = {
        "ids": ids,
        "points": vectors,
        "centre": centroid,
        "codes": np.packbits(rotated > 0),
        "scalars": scalars,
    }
    return {name: array.tobytes() for name, array in arrays.items()} | {
        "radius": norms.max(),
        "seed": seed,
    }


@dataclass(frozen=True)
class Block:
    """A view of a stored ``BLOCK_SCHEMA`` row. Neither its codes nor its vectors are unpacked."""

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    codes: np.ndarray
    scalars: np.ndarray
    seed: int

    @classmethod
    def of(cls, row: dict) -> "Block":
        ids = np.frombuffer(row["ids"], np.int64)
        centroid = np.frombuffer(row["centre"])
        points = np.frombuffer(
            row["points"], f"f{len(row['points']) // (len(ids) * len(centroid))}"
        )
        codes = np.frombuffer(row["codes"], np.uint8)
        scalars = np.frombuffer(row["scalars"]).reshape(3, -1)
        return cls(
            ids,
            points.reshape(len(ids), -1),
            centroid,
            codes.reshape(len(ids), -1),
            scalars,
            row["seed"],
        )

    def estimates(self, queries: np.ndarray, num_stddevs: float = 0) -> np.ndarray:
        """Estimate the inner product of each (vector, query) pair, plus ``num_stddevs`` standard deviations of error.

        Each code byte indexes a 256-entry lookup table of signed sums over eight components of the rotated queries.
        """
        directions, norms = _normalize_residuals(queries - self.centre)
        rotated = directions @ _random_rotation(
            len(self.centre), 8 * self.codes.shape[1], self.seed
        )
        lookup_tables = _SIGNS_OF_BYTE @ rotated.T.astype(np.float32).reshape(
            -1, 8, len(queries)
        )
        sums = np.zeros((len(self.ids), len(queries)), np.float32)
        for table, code_bytes in zip(lookup_tables, self.codes.T):
            sums += table.take(code_bytes, axis=0)
        scales, offsets, errors = self.scalars[:, :, None]
        return (
            (sums * scales + num_stddevs * errors) * norms
            + offsets
            + queries @ self.centre
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        confidence: float,
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``query_id``, ``vec_id`` and ``score`` of each query's top ``k`` non-self matches at or above its threshold."""
        batch_size = math.ceil(
            _ESTIMATES_PER_BATCH / max(len(self.ids), 32 * self.codes.shape[1])
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            # Keep k + 1 candidates, since one of them may be the query itself.
            rows, columns, scores = self._reranked(
                queries[batch], thresholds[batch], min(k + 1, len(self.ids)), confidence
            )
            order = np.flatnonzero(query_ids[batch][rows] != self.ids[columns])
            order = order[np.lexsort((columns[order], -scores[order], rows[order]))]
            top_k = order[
                np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
            ]
            results = {
                "query_id": query_ids[batch][rows[top_k]],
                "vec_id": self.ids[columns[top_k]],
                "score": scores[top_k],
            }
            yield pa.record_batch(results)

    def _reranked(
        self, queries: np.ndarray, thresholds: np.ndarray, count: int, confidence: float
    ) -> list[np.ndarray]:
        """Return query indices, vector indices and exact scores for pairs that meet the query's threshold.

        An unset threshold defaults to the lowest exact score among the ``count`` vectors with the highest upper bounds.
        """
        upper_bounds, thresholds = (
            self.estimates(queries, confidence),
            thresholds.copy(),
        )
        unset = np.flatnonzero(thresholds == -np.inf)
        top_candidates = np.argpartition(upper_bounds.T[unset], -count, axis=1)[
            :, -count:
        ].ravel()
        thresholds[unset] = (
            self._exact_scores(queries, np.repeat(unset, count), top_candidates)
            .reshape(-1, count)
            .min(axis=1)
        )
        is_candidate = upper_bounds >= thresholds - 1e-9 * np.abs(queries) @ np.abs(
            self.centre
        )
        is_candidate[top_candidates, np.repeat(unset, count)] = True
        columns, rows = np.nonzero(is_candidate)
        scores = self._exact_scores(queries, rows, columns)
        return [
            values[scores >= thresholds[rows]] for values in (rows, columns, scores)
        ]

    def _exact_scores(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute inner products for the given pairs, summing left to right so that identical vectors tie exactly."""
        scores = np.empty(len(rows))
        batch_size = math.ceil(_PRODUCTS_PER_BATCH / len(self.centre))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            scores[batch] = np.cumsum(
                queries[rows[batch]] * self.points[columns[batch]], axis=1
            )[:, -1]
        return scores


def _normalize_residuals(residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(residuals, axis=1)
    return residuals / np.where(norms > 0, norms, 1)[:, None], norms


@lru_cache(maxsize=4)
def _random_rotation(dimension: int, bits: int, seed: int) -> np.ndarray:
    """Return a random rotation matrix for vectors zero-padded to ``bits`` dimensions, omitting the padding rows."""
    return np.linalg.qr(np.random.RandomState(seed).standard_normal((bits, dimension)))[
        0
    ].T
