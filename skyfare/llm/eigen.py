"""Leading eigenpairs of a symmetric operator that is known only by its products with blocks of vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

PRECISION = 1e-13        # residuals are reduced below this share of the largest eigenvalue
INNER_STEPS = 3          # products spent on each correction
SPACE = 4                # the search space has up to so many times the wanted vectors
MOST_ROUNDS = 300


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of ``product(x) = right`` after ``steps`` steps of MINRES, one for each column.

    All columns advance together, so that a step takes one product.
    """
    def divided(x, by):
        return np.divide(x, by, out=np.zeros(np.broadcast_shapes(x.shape, by.shape)), where=by > 0)

    beta = np.linalg.norm(right, axis=0)
    v, before = divided(right, beta), np.zeros_like(right)
    x, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, beta = beta, np.zeros_like(beta)
    c, c_before, s, s_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p -= alpha * v + beta * before
        beta_next = np.linalg.norm(p, axis=0)
        # Rotations turn the tridiagonal matrix of the products into a triangular one, column by column.
        corner = c * alpha - c_before * s * beta
        diagonal = np.hypot(corner, beta_next)
        w, w_before = divided(v - (s * alpha + c_before * c * beta) * w - s_before * beta * w_before, diagonal), w
        c, c_before, s, s_before = divided(corner, diagonal), c, divided(beta_next, diagonal), s
        x += c * left * w
        left = -s * left
        v, before, beta = divided(p, beta_next), v, beta_next
    return x


def _orthonormal(vectors: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``bases``."""
    basis = np.hstack(bases)
    norms = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, norms > 0] / norms[norms > 0]
    for _ in range(2):       # once more, as the first pass leaves rounding errors behind
        vectors = vectors - basis @ (basis.T @ vectors)
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10]
    return vectors


def leading_eigenpairs(product: Product, size: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns, by Jacobi-Davidson.

    ``product`` applies the symmetric operator to the columns of a matrix with
    ``size`` rows.  Each round takes the best vectors of the search space,
    locks those at full precision and adds, for the others, the solution of
    the correction equation orthogonal to all of them.  Multiple eigenvalues
    are found with all their vectors.
    """
    wanted = min(wanted, size)
    space = _orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, 2 * wanted))), np.empty((size, 0)))
    images = product(space)
    locked, values = np.empty((size, 0)), np.empty(0)
    for _ in range(MOST_ROUNDS):
        small = space.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        missing = wanted - len(values)
        best, theta = space[:, :missing], ritz[:missing]
        residuals = images[:, :missing] - best * theta
        residuals -= locked @ (locked.T @ residuals)
        done = np.linalg.norm(residuals, axis=0) <= PRECISION * max(np.abs(ritz[0]), *np.abs(values[:1]), 0.0)
        if len(values) + space.shape[1] == size:
            done[:] = True       # nothing is left outside the search space
        ready = missing if done.all() else int(np.argmin(done))
        locked, values = np.hstack([locked, best[:, :ready]]), np.append(values, theta[:ready])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        best, theta, residuals = best[:, ready:], theta[ready:], residuals[:, ready:]
        space, images = space[:, ready:], images[:, ready:]
        held = np.hstack([locked, best])

        def outside(x):
            return x - held @ (held.T @ x)

        steps = minres(lambda x: outside(product(outside(x)) - theta * x), -outside(residuals), INNER_STEPS)
        if space.shape[1] + steps.shape[1] > max(SPACE * wanted, 2):
            space, images = space[:, :2 * wanted], images[:, :2 * wanted]
        added = _orthonormal(steps, locked, space)
        if not added.shape[1]:
            # The corrections lie in the space already: go on with directions of chance.
            chance = np.random.default_rng(seed + len(values) + 1).standard_normal((size, len(theta)))
            added = _orthonormal(chance, locked, space)
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])
    raise ArithmeticError(f"eigenvectors did not reach full precision in {MOST_ROUNDS} rounds")
