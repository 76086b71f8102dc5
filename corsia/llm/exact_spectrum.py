"""Eigenvalues and eigenvectors of an integer covariance matrix, from its exact characteristic polynomial.

The polynomial is found modulo many primes by Hessenberg reduction and put together by Chinese
remaindering.  All its roots are real, so counting sign changes of the shifted polynomial tells exactly how
many lie above a point; bisection by that count isolates them, repeated ones too.  Eigenvectors follow by inverse
iteration with whole-number arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, isqrt

import numpy as np


def primes_below(top: int) -> Iterator[int]:
    """Primes under ``top`` (at most 2**31), from the largest down."""
    small = [p for p in range(2, 47000) if all(p % q for q in range(2, isqrt(p) + 1))]
    for start in range(top, 2, -100_000):
        low = max(start - 100_000, 2)
        free = np.ones(start - low, bool)
        for p in small:
            first = max(p * p, -(-low // p) * p)
            free[first - low::p] = False
        yield from (np.flatnonzero(free)[::-1] + low).tolist()


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """det(x - matrix) modulo ``prime`` (below 2**31): coefficients from the constant up.

    ``matrix`` holds remainders.  Similarity steps bring it to Hessenberg form, whose polynomial follows
    from its leading blocks.
    """
    h, size = matrix.astype(np.int64) % prime, len(matrix)
    for j in range(size - 2):
        below = np.flatnonzero(h[j + 1:, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        factors = h[j + 2:, j] * pow(int(h[j + 1, j]), -1, prime) % prime
        h[j + 2:] = (h[j + 2:] - factors[:, None] * h[j + 1] % prime) % prime
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2:] * factors % prime).sum(axis=1)) % prime
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(1, size + 1):
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - h[k - 1, k - 1] * blocks[k - 1]) % prime
        product, factors = 1, np.zeros(k - 1, np.int64)
        for i in range(k - 2, -1, -1):
            product = product * int(h[i + 1, i]) % prime
            factors[i] = int(h[i, k - 1]) * product % prime
        blocks[k] = (blocks[k] - (factors[:, None] * blocks[:k - 1] % prime).sum(axis=0)) % prime
    return blocks[size]


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes whose product exceeds twice every coefficient of the matrix's polynomial.

    Coefficient k of a covariance matrix is the sum of its k-fold products of eigenvalues, at most
    comb(size, k) * (trace / k) ** k.
    """
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    bound = 2 * max([comb(size, k) * (trace // k + 1) ** k for k in range(1, size + 1)], default=1)
    chosen, product = [], 1
    for prime in primes_below(1 << 31):
        if product > bound:
            break
        chosen.append(prime)
        product *= prime
    return chosen


def joined_remainders(primes: list[int], remainders: list[list[int]]) -> list[int]:
    """The integers, negative ones too, that leave ``remainders[i]`` modulo ``primes[i]``; found pairwise."""
    parts = list(zip(primes, remainders))
    while len(parts) > 1:
        paired = []
        for (p, left), (q, right) in zip(parts[::2], parts[1::2]):
            inverse = pow(p, -1, q)
            paired.append((p * q, [a + p * ((b - a) * inverse % q) for a, b in zip(left, right)]))
        parts = paired + parts[len(parts) - len(parts) % 2:]
    product, values = parts[0]
    return [v - product if 2 * v > product else v for v in values]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial that has only real ones exceed ``point``, repeated ones counted each time.

    That is the number of sign changes among the coefficients once ``point`` is moved to zero.
    """
    shifted = list(polynomial)
    for last in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, last - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, top: int, bits: int = 64) -> list[int]:
    """The ``count`` largest roots times 2**bits, rounded up, in falling order; all roots are real and in 0..top.

    Bisects by the number of roots above a point.  Once an interval holds one root, the sign of
    the polynomial tells on which side it is; an interval of unit width holds a repeated root.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    found: list[int] = []
    pending = [(-1, top << bits, degree, 0)]  # an interval (low, high] and the numbers of roots above its ends
    while pending and len(found) < count:
        low, high, above_low, above_high = pending.pop()
        if high - low == 1:
            found += [high] * (above_low - above_high)
        elif above_low > above_high:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = roots_above(scaled, middle)
            else:
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
            pending += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def null_vectors(matrix: list[list[int]], root: int, count: int, bits: int = 64) -> np.ndarray:
    """``count`` orthogonal unit vectors (rows) that ``matrix`` only stretches, by ``root`` / 2**bits.

    Inverse iteration: the matrix less the root is nearly singular, and solving with it leaves of any start
    what lies in its null space.  All arithmetic is on integers with 2 * ``bits`` binary places.
    """
    places, size = 2 * bits, len(matrix)
    left = np.array(matrix, object) << places
    left[range(size), range(size)] -= root << places - bits
    order = np.arange(size)
    for j in range(size):
        pivot = j + int(np.argmax(abs(left[j:, j])))
        left[[j, pivot]], order[[j, pivot]] = left[[pivot, j]], order[[pivot, j]]
        left[j, j] = left[j, j] or 1
        left[j + 1:, j] = (left[j + 1:, j] << places) // left[j, j]
        left[j + 1:, j + 1:] -= left[j + 1:, j, None] * left[j, j + 1:] >> places
    found: list[np.ndarray] = []
    for start in range(count):
        # A made-up start with a share in every direction; further ones differ from it.
        vector = np.array([(1 << places) // (1 + (i * (2 * start + 1)) % (size + start + 1)) for i in range(size)], object)
        for _ in range(3):
            vector = vector[order]
            for j in range(size):
                vector[j + 1:] -= left[j + 1:, j] * vector[j] >> places
            for j in range(size - 1, -1, -1):
                vector[j] = (vector[j] << places) // left[j, j]
                vector[:j] -= left[:j, j] * vector[j] >> places
            for _ in range(2):
                vector = (vector << places) // (isqrt(int((vector * vector).sum())) or 1)
                for other in found:
                    vector = vector - (other * ((vector * other).sum() >> places) >> places)
        found.append((vector << places) // isqrt(int((vector * vector).sum())))
    exact = np.array(found, object)
    return (exact >> places - 62).astype(np.float64) / 2.0**62 if count else np.zeros((0, size))
