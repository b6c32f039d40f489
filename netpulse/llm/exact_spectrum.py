"""Leading eigenvalues and eigenvectors of an integer matrix, from its exact characteristic polynomial.

The polynomial is computed modulo many primes, each by reduction to Hessenberg
form, and put together by Chinese remaindering.  A symmetric matrix has only real
roots, so the sign changes of the polynomial's coefficients, shifted to any point,
count the roots above that point exactly.  Bisection on that count isolates each
root and refines it far beyond double precision, however close the others are.
Eigenvectors span the null space of the matrix less the root; inverse iteration in
fixed-point integers finds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

#: Binary digits of roots after the point, and of the numbers that eigenvectors are solved in.
ROOT_BITS = 80
SOLVE_BITS = 160


def is_prime(n: int) -> bool:
    """Whether an odd number from 11 to 3 * 10**9 is prime (Miller-Rabin with bases 2, 3, 5 and 7)."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        powers = [pow(base, n - 1 >> k, n) for k in range(twos, 0, -1)]
        if powers[0] != 1 and n - 1 not in powers:
            return False
    return True


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes below 2**31 whose product exceeds twice any coefficient of the polynomial.

    For eigenvalues from 0 on, coefficient k is at most binomial(d, k) (trace / d)**k.
    """
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    mean = trace // max(size, 1) + 1
    bound = 2 * max(math.comb(size, k) * mean ** k for k in range(size + 1))
    found, product, n = [], 1, 2 ** 31 - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomials_modulo(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """A row for each prime: the coefficients of det(x I - matrix) modulo it, constant term first."""
    size, p = len(matrix), np.array(primes, np.int64)[:, None, None]
    h = np.array([[[cell % q for cell in row] for row in matrix] for q in primes], np.int64).reshape(-1, size, size)
    for k in range(size - 2):
        for at in np.flatnonzero(h[:, k + 1, k] == 0):  # another row below must lead
            below = np.flatnonzero(h[at, k + 2:, k])
            if len(below):
                swap, to = [k + 1, k + 2 + below[0]], [k + 2 + below[0], k + 1]
                h[at, swap] = h[at, to]
                h[at][:, swap] = h[at][:, to]
        inverse = np.array([pow(int(lead), -1, q) if lead else 0 for lead, q in zip(h[:, k + 1, k], primes)], np.int64)
        factor = h[:, k + 2:, k] * inverse[:, None] % p[:, 0]
        h[:, k + 2:, k:] = (h[:, k + 2:, k:] - factor[:, :, None] * h[:, None, k + 1, k:] % p) % p  # zeros further left
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p).sum(axis=2)) % p[:, 0]
    chain = np.zeros((len(primes), size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    chain[:, 0, 0] = 1
    for k in range(1, size + 1):
        below, weight = np.ones(len(primes), np.int64), np.zeros((len(primes), k), np.int64)
        for i in range(k - 1, -1, -1):
            weight[:, i] = h[:, i, k - 1] * below % p[:, 0, 0]
            if i:
                below = below * h[:, i, i - 1] % p[:, 0, 0]
        chain[:, k, 1:] = chain[:, k - 1, :-1]
        chain[:, k] = (chain[:, k] - (chain[:, :k] * weight[:, :, None] % p).sum(axis=1)) % p[:, 0]
    return chain[:, size]


def combine(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers of least absolute value with these residues (a row for each prime)."""
    total, product = [0] * residues.shape[1], 1
    for row, prime in zip(residues.tolist(), primes):
        inverse = pow(product, -1, prime)
        total = [t + product * ((r - t) * inverse % prime) for t, r in zip(total, row)]
        product *= prime
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """Roots greater than ``point``, with multiplicity, of a polynomial that has only real roots."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def leading_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots times 2**ROOT_BITS, by falling value, repeated by multiplicity."""
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - k) for k, c in enumerate(polynomial)]
    top = 1 + max((abs(c) for c in scaled[degree - 1:degree]), default=0)  # the sum of all roots
    above = {0: roots_above(scaled, 0), top: 0}
    roots = []
    for k in range(1, min(count, above[0]) + 1):
        low = max(p for p, n in above.items() if n >= k)
        high = min(p for p, n in above.items() if n < k)
        while above[low] - above[high] > 1 and high - low > 1:
            middle = (low + high) // 2
            above[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= k else (low, middle)
        beyond = 1 if k % 2 else -1  # the polynomial's sign once only k - 1 roots are greater
        while high - low > 1:  # a single root is left
            middle, value = (low + high) // 2, 0
            for c in reversed(scaled):
                value = value * middle + c
            low, high = (middle, high) if value * beyond < 0 else (low, middle)
        roots.append(high)
    return roots


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``x`` with matrix x = right, in integers scaled by 2**SOLVE_BITS; a vanishing pivot counts as 1."""
    a, b = matrix.copy(), right.copy()
    size = len(b)
    for k in range(size):
        lead = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, lead]], b[[k, lead]] = a[[lead, k]], b[[lead, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1:, k] << SOLVE_BITS) // a[k, k]
        a[k + 1:, k:] -= factor[:, None] * a[k, k:] >> SOLVE_BITS
        b[k + 1:] -= factor * b[k] >> SOLVE_BITS
    x = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        x[k] = ((b[k] << SOLVE_BITS) - (a[k, k + 1:] * x[k + 1:]).sum()) // a[k, k]
    return x


def unit(vector: np.ndarray) -> np.ndarray:
    """The vector at length 2**SOLVE_BITS."""
    length = math.isqrt(int((vector * vector).sum())) or 1
    return (vector << SOLVE_BITS) // length


def eigenvectors(matrix: list[list[int]], roots: list[int]) -> Iterator[np.ndarray]:
    """A unit eigenvector, in doubles, for each root of :func:`leading_roots`.

    Those of equal roots are at right angles to each other.
    """
    exact = np.array(matrix, object) << ROOT_BITS
    found: list[np.ndarray] = []
    for k, root in enumerate(roots):
        shifted = exact - np.diag(np.full(len(exact), root, object))
        x = np.array([pow(i + 2, k + 1, 8191) << SOLVE_BITS for i in range(len(exact))], object)  # no two in line
        for _ in range(2):
            x = unit(solve(shifted, x))
            for other in found:
                x = x - ((x * other).sum() * other >> 2 * SOLVE_BITS)
            x = unit(x)
        found.append(x)
        yield np.array([math.ldexp(c, -SOLVE_BITS) for c in x])
