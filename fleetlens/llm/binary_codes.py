"""Encode vectors as binary codes using iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_CALIBRATION_PAIRS = 4096


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, avoiding overflow; zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = 30
) -> np.ndarray:
    """Learn a rotation that maps centred points close to the vertices of the binary hypercube.

    Starting from a random rotation, this alternates between assigning points to their nearest
    vertices and solving the resulting orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(steps):
        vertices = np.where(points @ rotation > 0, 1.0, -1.0)
        # Regularize towards the previous rotation to stabilize directions the data does not span.
        u, _, vt = np.linalg.svd(points.T @ vertices + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes, with one bit per hyperplane through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray
    segment_bits: int

    def segments(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's binary code as integers of ``segment_bits`` bits each.

        Rows longer than ``centre`` are split into chunks of that length, which are summed.
        """
        dim = len(self.centre)
        padded = np.pad(normalize_rows(vectors), ((0, 0), (0, -vectors.shape[1] % dim)))
        reduced = padded.reshape(len(vectors), -1, dim).sum(axis=1)
        bits = (reduced - self.centre) @ self.planes > 0
        return bits.reshape(len(bits), -1, self.segment_bits) @ (
            1 << np.arange(self.segment_bits)
        )


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
):
    """Pair sampled vectors with synthetic neighbours at exactly the given cosine similarity.

    Half of the neighbours lie towards other sampled vectors, and half in random directions.
    """
    points, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    targets[::2] = 0
    targets += 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = normalize_rows(
        targets - points * (targets * points).sum(axis=1, keepdims=True)
    )
    return points, cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def fit_quantiser(
    sample: np.ndarray,
    segment_bits: int,
    radius: int,
    min_cosine: float,
    recall: float,
    seed: int,
) -> tuple[Quantiser, int]:
    """Fit a quantiser and return it with a full-code Hamming distance cutoff for candidate pairs.

    Segments are added, using as many rotations of the principal axes as needed, until a fraction
    ``recall`` of calibration pairs at exactly ``min_cosine`` have a segment within ``radius`` bits.
    """
    rng = np.random.default_rng(seed)
    sample = normalize_rows(sample)
    centre = sample.mean(axis=0)
    centred = sample - centre
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    points, neighbours = _make_calibration_pairs(sample, min_cosine, rng)
    # Hyperplanes through the centre of one tight cluster would split near duplicates half the time.
    centre /= max(1.0, 2 * np.linalg.norm(centre))
    planes, num_bits = axes[:, :0], 0
    while True:
        num_bits += segment_bits
        while planes.shape[1] < num_bits:
            new_planes = axes @ learn_rotation(centred @ axes, rng)
            if (np.abs(planes.T @ new_planes).max(axis=0, initial=0) > 0.95).all():
                # In low dimensions all restarts converge to the same planes, which adds no recall.
                new_planes = axes @ learn_rotation(centred @ axes, rng, steps=0)
            planes = np.hstack([planes, new_planes])
        quantiser = Quantiser(centre, planes[:, :num_bits], segment_bits)
        distances = np.bitwise_count(
            quantiser.segments(points) ^ quantiser.segments(neighbours)
        )
        if (distances <= radius).any(axis=1).mean() >= recall:
            return quantiser, int(distances.sum(axis=1).max())
        if num_bits >= 256 * segment_bits:
            raise ValueError(
                f"recall {recall} is out of reach; choose fewer segment_bits"
            )
