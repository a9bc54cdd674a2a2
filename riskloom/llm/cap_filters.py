"""Spherical-cap locality-sensitive filters whose directions form random product codes.

A unit vector passes a filter if its inner product with the filter's direction reaches a threshold
(`height`). Given a large number of narrow filters, similar vectors often share a filter and
dissimilar ones rarely do. In a product code, a direction combines one codeword from each of a few
small codebooks over disjoint coordinates. The inner product is then a sum over the codebooks, so
the filters that a vector passes can be enumerated without scanning the rest.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from riskloom.llm.arrays import GOLDEN_RATIO_64, mix64

# Fewer codebooks make the directions more independent, but larger codebooks cost more to decode.
MAX_CODEWORDS = 512
MIN_PADDED_DIM = 16
# Target number of unrelated vectors that collide in a filter, assuming a uniform distribution.
TARGET_VECTORS_PER_FILTER = 200
MAX_FILTER_PASS_RATE = 0.02
CALIBRATION_PAIRS = 2000
SKETCH_BITS = 128
# Fraction of the false-negative budget allocated to the sketches; the filters get the rest.
SKETCH_MISS_RATE = 0.05


@dataclass(frozen=True)
class CapFilters:
    """A set of product codes for vectors of a fixed dimension.

    For each code, two rounds of `rotation` and that code's `signs` approximate an independent
    random rotation of the vector. The result is projected onto `codewords` to score each codeword.
    A SimHash sketch records which side of each hyperplane in `planes` a vector lies on, and
    `near_bits` is the maximum Hamming distance between the sketches of two neighbours.
    """

    dimension: int
    rotation: np.ndarray
    signs: np.ndarray
    codewords: np.ndarray
    height: float
    planes: np.ndarray | None = None
    near_bits: int = SKETCH_BITS

    @classmethod
    def design(
        cls, dimension: int, num_vectors: int, cosine: float, recall: float, seed: int
    ):
        """Build filters sized for `num_vectors`, with enough codes to reach `recall` at `cosine`.

        The recall of a single code is estimated on random pairs with exactly that similarity. The
        codes are randomly rotated, so the estimate holds for any pair regardless of the data.
        """
        rng = np.random.default_rng([seed, dimension])
        padded_dim = max(MIN_PADDED_DIM, dimension)
        angles = np.linspace(0, np.pi, 20_001)
        angle_cdf = np.cumsum(np.sin(angles) ** (padded_dim - 2))
        angle_cdf /= angle_cdf[-1]
        # A cap much narrower than the angle between two neighbours would rarely contain both.
        min_pass_rate = np.interp(
            min(max(2.4 * math.acos(cosine), 0.7), 1.3), angles, angle_cdf
        )
        pass_rate = max(
            min(TARGET_VECTORS_PER_FILTER / num_vectors, MAX_FILTER_PASS_RATE),
            min_pass_rate,
        )
        height = math.cos(np.interp(pass_rate, angle_cdf, angles))

        # Size each code so that a vector passes one of its filters on average.
        codewords = _random_codewords(rng, padded_dim, directions=1 / pass_rate)
        single_code = cls(
            padded_dim,
            _random_orthogonal_matrix(rng, padded_dim),
            np.ones((1, 2, padded_dim)),
            codewords,
            height,
        )

        recall_per_code = single_code._found_share(rng, cosine)
        num_codes = math.ceil(
            math.log((1 - recall) * (1 - SKETCH_MISS_RATE))
            / math.log(1 - recall_per_code)
        )
        return replace(
            single_code,
            dimension=dimension,
            signs=rng.choice([-1.0, 1.0], (num_codes, 2, padded_dim)),
            planes=rng.standard_normal((dimension, SKETCH_BITS)),
            near_bits=_max_hamming_distance(
                math.acos(cosine) / math.pi, (1 - recall) * SKETCH_MISS_RATE
            ),
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's SimHash sketch, packed into a row of bytes."""
        return np.packbits(unit_vectors @ self.planes > 0, axis=1)

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit filter ID of every filter match, sorted by row."""
        rotated = unit_vectors @ self.rotation[: self.dimension]
        rows = []
        filter_ids = []
        for code_index, (first_signs, second_signs) in enumerate(self.signs):
            transformed = ((rotated * first_signs) @ self.rotation) * second_signs
            matched_rows, direction_ids = list_decode(
                np.tensordot(transformed, self.codewords, 1), self.height
            )
            salt = np.uint64(code_index << 32 | self.dimension)
            rows.append(matched_rows)
            filter_ids.append(
                mix64(mix64(direction_ids.view(np.uint64) + GOLDEN_RATIO_64) + salt)
            )
        rows = np.concatenate(rows)
        filter_ids = np.concatenate(filter_ids).view(np.int64)
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]

    def _found_share(self, rng: np.random.Generator, cosine: float) -> float:
        """Conservatively estimate the fraction of pairs at `cosine` that share a filter."""
        anchors, orthogonal = _l2_normalize(
            rng.standard_normal((2, CALIBRATION_PAIRS, self.dimension))
        )
        orthogonal = _l2_normalize(
            orthogonal - anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        anchor_hits, neighbour_hits = (
            set(zip(*self.passed(vectors))) for vectors in (anchors, neighbours)
        )
        num_matched = len({row for row, _ in anchor_hits & neighbour_hits})
        return max(num_matched - 2 * math.sqrt(num_matched), 1) / CALIBRATION_PAIRS


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all codeword combinations whose summed `scores[row, codebook, word]` reach `threshold`.

    Returns row indices and combinations (one word per codebook) as base-`codebook_size` integers.
    A prefix is pruned if the best scores of the remaining codebooks cannot reach the threshold.
    """
    _, num_codebooks, codebook_size = scores.shape
    max_scores = scores.max(axis=2)
    rows = np.flatnonzero(max_scores.sum(axis=1) >= threshold)
    direction_ids = np.zeros(len(rows), np.int64)
    partial_sums = np.zeros(len(rows))
    for codebook in range(num_codebooks):
        required_scores = (
            threshold - partial_sums - max_scores[:, codebook + 1 :].sum(axis=1)[rows]
        )
        parent, codeword = np.nonzero(
            scores[rows, codebook] >= required_scores[:, None]
        )
        rows = rows[parent]
        direction_ids = direction_ids[parent] * codebook_size + codeword
        partial_sums = partial_sums[parent] + scores[rows, codebook, codeword]
    return rows, direction_ids


def _random_codewords(
    rng: np.random.Generator, dimension: int, directions: float
) -> np.ndarray:
    """Sample a `[coordinate, codebook, word]` array; one word per codebook sums to unit length."""
    num_codebooks = max(2, math.ceil(math.log(directions, MAX_CODEWORDS)))
    codebook_size = round(directions ** (1 / num_codebooks))
    codebooks = []
    for basis in np.array_split(
        _random_orthogonal_matrix(rng, dimension), num_codebooks
    ):
        codebook = _l2_normalize(
            rng.standard_normal((codebook_size, len(basis)))
        ) * math.sqrt(len(basis) / dimension)
        codebooks.append((codebook @ basis).T)
    return np.stack(codebooks, axis=1)


def _max_hamming_distance(flip_prob: float, max_miss_rate: float) -> int:
    """Return the smallest Hamming distance exceeded with probability at most `max_miss_rate`."""
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob > max_miss_rate:
            return bits
    return 0


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _random_orthogonal_matrix(rng: np.random.Generator, dimension: int) -> np.ndarray:
    return np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
