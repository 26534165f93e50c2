"""Classifier chain of sparse logistic models, each using earlier models' probabilities as features (Read et al., 2011)."""

from typing import NamedTuple

import numpy as np

from postlens.llm.batches import sizes_to_offsets

_LASSO, _RIDGE = 0.7, 0.01
_NEW_TERMS_PER_SWEEP = 32
_MAX_SWEEPS = 60
_TOLERANCE = 5e-3


class Features(NamedTuple):
    """A `dense[document, feature]` matrix and a sparse COO matrix with `values` at (`documents`, `terms`)."""

    dense: np.ndarray
    documents: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class ChainClassifier(NamedTuple):
    """Weights for one category. `dense` covers the dense features, earlier probabilities and the intercept."""

    terms: np.ndarray
    dense: np.ndarray

    def probabilities(
        self, features: Features, previous_probs: list[np.ndarray]
    ) -> np.ndarray:
        """Return the probability of this category for each document."""
        sparse_logits = np.bincount(
            features.documents,
            features.values * self.terms[features.terms],
            len(features.dense),
        )
        return _sigmoid(
            sparse_logits + _build_dense_inputs(features, previous_probs) @ self.dense
        )


def predict_chain(
    classifiers: list[ChainClassifier], features: Features
) -> list[np.ndarray]:
    """Predict the probabilities of each category, in chain order."""
    probs = []
    for classifier in classifiers:
        probs.append(classifier.probabilities(features, probs))
    return probs


def fit_chain(
    features: Features, num_terms: int, labels: np.ndarray, folds: np.ndarray
) -> list[ChainClassifier]:
    """Fit one classifier per column of `labels`, whose values are 0, 1 or NaN for unlabelled.

    Later classifiers are trained on out-of-fold probabilities. In-sample probabilities would be more
    accurate than those for unseen documents, and would be given too much weight.
    """
    classifiers, out_of_fold_probs = [], []
    for label in labels.T:
        is_labelled = ~np.isnan(label)
        classifiers.append(
            _fit_classifier(features, num_terms, out_of_fold_probs, label, is_labelled)
        )
        if len(classifiers) < labels.shape[1]:
            probs = np.zeros(len(label))
            for fold in np.unique(folds):
                classifier = _fit_classifier(
                    features,
                    num_terms,
                    out_of_fold_probs,
                    label,
                    is_labelled & (folds != fold),
                )
                probs[folds == fold] = classifier.probabilities(
                    features, out_of_fold_probs
                )[folds == fold]
            out_of_fold_probs.append(probs)
    return classifiers


def _fit_classifier(
    features: Features,
    num_terms: int,
    previous_probs: list[np.ndarray],
    label: np.ndarray,
    train_mask: np.ndarray,
) -> ChainClassifier:
    """Fit elastic-net logistic regression on the `train_mask` rows by coordinate descent over a growing active set.

    Term weights are constrained to be non-negative, so padding a text with benign words cannot mask its other content.
    """
    dense = _build_dense_inputs(features, previous_probs)[train_mask]
    target = label[train_mask]
    entries = np.flatnonzero(train_mask[features.documents])
    entries = entries[np.argsort(features.terms[entries], kind="stable")]
    columns = features.terms[entries]
    values = features.values[entries]
    rows = (np.cumsum(train_mask) - 1)[features.documents[entries]]
    offsets = sizes_to_offsets(np.bincount(columns, minlength=num_terms))
    weights = np.zeros(num_terms)
    dense_weights = np.zeros(dense.shape[1])
    dense_weights[-1] = np.log((target.sum() + 0.01) / (len(target) - target.sum() + 1))
    if not target.any():
        return ChainClassifier(weights, dense_weights)
    logits = dense @ dense_weights
    for _ in range(_MAX_SWEEPS):
        previous_weights = np.concatenate([weights, dense_weights])
        gradients = (
            np.bincount(columns, values * (target - _sigmoid(logits))[rows], num_terms)
            - _LASSO
        )
        candidate_scores = np.where(
            weights > 0, 0, gradients / np.sqrt(1 + np.diff(offsets))
        )
        candidates = np.argsort(-candidate_scores, kind="stable")[:_NEW_TERMS_PER_SWEEP]
        for term in [
            *np.flatnonzero(weights),
            *candidates[candidate_scores[candidates] > 0],
        ]:
            term_rows = rows[offsets[term] : offsets[term + 1]]
            term_values = values[offsets[term] : offsets[term + 1]]
            predicted = _sigmoid(logits[term_rows])
            gradient = (
                term_values @ (target[term_rows] - predicted)
                - _LASSO
                - _RIDGE * weights[term]
            )
            step = max(
                min(
                    gradient
                    / (term_values**2 @ (predicted * (1 - predicted)) + _RIDGE),
                    1,
                ),
                -1,
                -weights[term],
            )
            weights[term] += step
            logits[term_rows] += step * term_values
        predicted = _sigmoid(logits)
        hessian = (dense.T * (predicted * (1 - predicted))) @ dense + np.diag(
            l2_penalties := _dense_l2_penalties(dense)
        )
        newton_step = np.linalg.solve(
            hessian, dense.T @ (target - predicted) - l2_penalties * dense_weights
        )
        newton_step /= max(1, np.abs(dense @ newton_step).max() / 2)
        dense_weights += newton_step
        logits += dense @ newton_step
        if (
            np.abs(np.concatenate([weights, dense_weights]) - previous_weights).max()
            < _TOLERANCE
        ):
            break
    return ChainClassifier(weights, dense_weights)


def _build_dense_inputs(
    features: Features, previous_probs: list[np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [features.dense, *previous_probs, np.ones(len(features.dense))]
    )


def _dense_l2_penalties(dense: np.ndarray) -> np.ndarray:
    """Return an L2 penalty of 1 for each dense weight, and a negligible one for the intercept."""
    return np.append(np.ones(dense.shape[1] - 1), 1e-4)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -50)))
