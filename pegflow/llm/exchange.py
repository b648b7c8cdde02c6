"""Exchange clustering of words (Kneser and Ney, 1993) for a class bigram model (Brown et al., 1992).

Up to a constant, the log-likelihood is the sum of n log n over the class bigram counts, minus the same sum over the
left and right marginals. Each word in turn moves to the class that increases it most, until convergence.
"""

from __future__ import annotations

import numpy as np

# Reserved classes: the text boundary, and words not assigned to any other class.
BOUNDARY, RARE = 0, 1
NUM_FIXED_CLASSES = 2

# Gains below this many nats per corpus token are treated as rounding error.
_MIN_GAIN = 1e-10
# Affinities are quantized to integer multiples of this unit so that sums do not depend on summation order.
_AFFINITY_UNIT = 1e-3


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    return (
        _n_log_n(class_bigrams).sum()
        - _n_log_n(class_bigrams.sum(axis=0)).sum()
        - _n_log_n(class_bigrams.sum(axis=1)).sum()
    )


def exchange(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Return the class of each word in a square bigram count matrix.

    The first ``NUM_FIXED_CLASSES`` words each keep their own class.
    """
    bigrams, words = bigrams.astype(float), np.arange(len(bigrams))
    classes = np.where(
        words < NUM_FIXED_CLASSES,
        words,
        NUM_FIXED_CLASSES
        + (words - NUM_FIXED_CLASSES) % (n_classes - NUM_FIXED_CLASSES),
    )
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    tolerance = _MIN_GAIN * bigrams.sum()
    self_loops = bigrams.diagonal().copy()
    np.fill_diagonal(bigrams, 0)

    def update_counts(
        word_class: int, outgoing: np.ndarray, incoming: np.ndarray, self_loop: float
    ) -> None:
        class_bigrams[word_class] += outgoing
        class_bigrams[:, word_class] += incoming
        class_bigrams[word_class, word_class] += self_loop

    def compute_gains(
        outgoing: np.ndarray, incoming: np.ndarray, self_loop: float, exact: bool
    ) -> np.ndarray:
        """Return the log-likelihood gain of adding an unassigned word to each class.

        Unless ``exact`` is set, this is an approximation that omits the word's neighbours from their class totals.
        """
        baseline = _n_log_n(class_bigrams)
        diag = class_bigrams.diagonal()
        row_sums = class_bigrams.sum(axis=1)
        col_sums = class_bigrams.sum(axis=0)
        if exact:
            row_sums = row_sums + incoming
            col_sums = col_sums + outgoing
        delta = (_n_log_n(class_bigrams + outgoing) - baseline).sum(axis=1) + (
            _n_log_n(class_bigrams + incoming[:, None]) - baseline
        ).sum(axis=0)
        # Correct the diagonal cell, which receives both the row and the column update.
        delta += (
            _n_log_n(diag + outgoing + incoming + self_loop)
            - _n_log_n(diag + outgoing)
            - _n_log_n(diag + incoming)
            + baseline.diagonal()
        )
        delta -= _n_log_n(row_sums + outgoing.sum() + self_loop) - _n_log_n(row_sums)
        return (
            delta - _n_log_n(col_sums + incoming.sum() + self_loop) + _n_log_n(col_sums)
        )

    converged, exact, visited = False, False, set()
    while not converged:
        # Approximate gains can cycle. Once an assignment repeats, switch to exact gains to guarantee termination.
        exact = exact or classes.tobytes() in visited
        visited.add(classes.tobytes())
        converged = True
        for word in words[NUM_FIXED_CLASSES:]:
            outgoing, incoming = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            update_counts(classes[word], -outgoing, -incoming, -self_loops[word])
            gains = compute_gains(outgoing, incoming, self_loops[word], exact)
            if (
                gains[
                    best_class := NUM_FIXED_CLASSES + gains[NUM_FIXED_CLASSES:].argmax()
                ]
                > gains[classes[word]] + tolerance
            ):
                classes[word], converged = best_class, False
            update_counts(classes[word], outgoing, incoming, self_loops[word])
    return classes


def compute_affinities(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the first-order gain of moving a word into each class (columns), per neighbour of each class (rows).

    Left-neighbour rows precede right-neighbour rows. Gains are additive, so words that are each a small fraction of
    any class can take their exchange step in parallel. The boundary class and empty classes never score highest.
    """
    smoothed = class_bigrams + 1
    pmi = np.log(
        smoothed * smoothed.sum() / np.outer(smoothed.sum(axis=1), smoothed.sum(axis=0))
    )
    gains = np.rint(np.concatenate((pmi, pmi.T)) / _AFFINITY_UNIT)
    gains[
        :,
        (class_bigrams.sum(axis=0) == 0) | (np.arange(len(class_bigrams)) == BOUNDARY),
    ] = (
        gains.min() - 1
    )
    return gains
