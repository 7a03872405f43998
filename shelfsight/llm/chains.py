"""Classifier chains (Read et al., 2011) of logistic regressions over hashed word features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfsight.llm.words import ROLLING_BASE, Words, counts_to_offsets, rolling_hashes

FEATURE_BITS = 22
STEM_LENGTH = 4
# Each feature's absolute log odds ratio is reduced by this many standard errors; it is dropped if nothing remains.
EVIDENCE_STD_ERRORS = 2.0
L2_PENALTY = 0.001
NEWTON_STEPS, CONJUGATE_STEPS = 12, 12


def _hash_to_feature_indices(strings: pa.Array, salt: int) -> np.ndarray:
    """Hash each string to a feature index, reading directly from the Arrow buffers."""
    offsets = counts_to_offsets(pc.binary_length(strings).to_numpy())
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[: offsets[-1]].astype(
        np.uint64
    )
    hashes = rolling_hashes(data + 256 * salt, offsets[:-1], offsets[1:]) * ROLLING_BASE
    return (hashes >> 64 - FEATURE_BITS).astype(np.int32)


def hash_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return three hashed features per word: its lowercased letters, their prefix stem, and its non-letter characters."""
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"\PL+", "")
    non_letters = pc.replace_substring_regex(vocabulary, r"\pL+", "")
    variants = (letters, pc.utf8_slice_codeunits(letters, 0, STEM_LENGTH), non_letters)
    return np.array(
        [
            _hash_to_feature_indices(variant, salt)
            for salt, variant in enumerate(variants, 1)
        ]
    )


def compute_length_scale(words: Words) -> np.ndarray:
    """Return ``1 / sqrt(word count)`` per text, which keeps sampling noise comparable in short and long texts."""
    return np.maximum(words.counts, 1) ** -0.5


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format with ``height`` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def where(self, mask: np.ndarray) -> "Sparse":
        return Sparse(
            self.rows[mask], self.columns[mask], self.values[mask], self.height
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit_logistic_regression(
    matrix: Sparse, width: int, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized log loss over the ``train_mask`` rows using preconditioned Newton-CG."""

    def transpose_matvec(
        vector: np.ndarray, values: np.ndarray = matrix.values
    ) -> np.ndarray:
        return np.bincount(matrix.columns, values * vector[matrix.rows], width)

    def loss(weights: np.ndarray) -> float:
        losses = np.logaddexp(0, matrix.times(weights) * (1 - 2 * labels))
        return losses[train_mask].sum() + L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(width)
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(matrix.times(weights))
        curvature = probs * (1 - probs) * train_mask
        hessian_diag = transpose_matvec(curvature, matrix.values**2) + L2_PENALTY
        residual = (
            transpose_matvec((labels - probs) * train_mask) - L2_PENALTY * weights
        )
        step = np.zeros(width)
        direction = residual / hessian_diag
        for _ in range(CONJUGATE_STEPS):
            if (residual_sq_norm := residual @ (residual / hessian_diag)) < 1e-9:
                break
            hessian_product = (
                transpose_matvec(curvature * matrix.times(direction))
                + L2_PENALTY * direction
            )
            step_size = residual_sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = (
                residual / hessian_diag
                + residual @ (residual / hessian_diag) / residual_sq_norm * direction
            )
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights


@dataclass(frozen=True)
class Link:
    """One category's classifier. ``context_weights`` holds the intercept and the weights of earlier links' outputs."""

    features: np.ndarray
    weights: np.ndarray
    context_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        matrix: Sparse,
        context: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
    ) -> "Link":
        """Fit the classifier, scaling each feature by its shrunken log odds ratio, after Wang and Manning (2012)."""
        positive = train_mask & (labels == 1)
        negative = train_mask & (labels == 0)
        width = matrix.columns.max(initial=0) + 1
        counts = [
            np.bincount(matrix.columns[mask[matrix.rows]], minlength=width)
            for mask in (positive, negative)
        ]
        contingency = (
            np.array(
                [
                    counts[0],
                    negative.sum() - counts[1],
                    counts[1],
                    positive.sum() - counts[0],
                ]
            )
            + 0.5
        )
        log_odds_ratio = np.log(
            contingency[0] * contingency[1] / (contingency[2] * contingency[3])
        )
        scale = np.abs(log_odds_ratio) - EVIDENCE_STD_ERRORS * np.sqrt(
            (1 / contingency).sum(axis=0)
        )

        selected = matrix.where((scale > 0)[matrix.columns] & train_mask[matrix.rows])
        features = np.flatnonzero(scale > 0)
        rows, columns = np.indices(context.shape).reshape(2, -1)
        design_matrix = Sparse(
            np.concatenate((selected.rows, rows)),
            np.concatenate(
                (np.cumsum(scale > 0)[selected.columns] - 1, len(features) + columns)
            ),
            np.concatenate(
                (selected.values * scale[selected.columns], context.ravel())
            ),
            matrix.height,
        )
        weights = _fit_logistic_regression(
            design_matrix,
            len(features) + context.shape[1],
            positive.astype(float),
            train_mask,
        )
        return cls(
            features,
            weights[: len(features)] * scale[features],
            weights[len(features) :],
        )

    def weight_table(self, width: int) -> np.ndarray:
        dense_weights = np.zeros(width, np.float32)
        dense_weights[self.features] = self.weights
        return dense_weights

    def probabilities(
        self, word_margins: np.ndarray, context: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(word_margins + context @ self.context_weights)


def fit_chain(
    matrix: Sparse, labels: np.ndarray, folds: np.ndarray
) -> tuple[list[Link], np.ndarray]:
    """Fit one link per column of ``labels`` (1, 0 or NaN for unknown); return the links and out-of-fold probabilities.

    Each link is trained on out-of-fold predictions for the earlier categories. This avoids label leakage, so the
    weights of those predictions reflect their accuracy on unseen texts.
    """
    is_used = np.zeros(2**FEATURE_BITS, bool)
    is_used[0] = is_used[matrix.columns] = True
    used_features = np.flatnonzero(is_used)
    matrix = Sparse(
        matrix.rows,
        np.cumsum(is_used, dtype=np.int32)[matrix.columns] - 1,
        matrix.values,
        matrix.height,
    )
    links, context = [], np.ones((matrix.height, 1))
    for target in labels.T:
        has_label = ~np.isnan(target)
        oof_probs = np.empty(matrix.height)
        for fold in np.unique(folds):
            link = Link.fit(matrix, context, target, has_label & (folds != fold))
            margins = matrix.where((folds == fold)[matrix.rows]).times(
                link.weight_table(len(used_features))
            )
            oof_probs[folds == fold] = link.probabilities(margins, context)[
                folds == fold
            ]
        link = Link.fit(matrix, context, target, has_label)
        links.append(
            Link(used_features[link.features], link.weights, link.context_weights)
        )
        context = np.column_stack((context, oof_probs))
    return links, context[:, 1:]


def predict_chain_probabilities(links: list[Link], texts: pa.Array) -> np.ndarray:
    """Return probabilities with one row per text and one column per link, feeding each link the earlier predictions."""
    words = Words.of(texts)
    features = hash_word_features(words.vocabulary)
    context = np.ones((len(texts), 1))
    for link in links:
        word_weights = link.weight_table(2**FEATURE_BITS)[features].sum(axis=0)
        margins = np.bincount(
            words.owners, word_weights[words.codes], len(texts)
        ) * compute_length_scale(words)
        context = np.column_stack((context, link.probabilities(margins, context)))
    return context[:, 1:] * (words.counts > 0)[:, None]
