"""Brute-force reference implementations used to verify the distributed models and parsers."""

import numpy as np

from ticketmill.schema import CATEGORICAL_COLUMNS


def one_hot_encode(rows, names=None):
    """Return the feature names and one-hot matrix, inferring the names from the rows if not given."""
    row_features = [
        {f"{column}_{row[column]}" for column in CATEGORICAL_COLUMNS} for row in rows
    ]
    names = names or sorted(set().union(*row_features))
    return names, np.array(
        [[name in features for name in names] for features in row_features], float
    )


def elastic_net(x, y, alpha=0.5, l1_ratio=0.5):
    """Fit an elastic net by proximal gradient descent and return the intercept and weights."""
    centred = x - x.mean(axis=0)
    hessian = centred.T @ centred / len(y) + alpha * (1 - l1_ratio) * np.eye(x.shape[1])
    cov_xy = centred.T @ y / len(y)
    step = 1 / np.linalg.eigvalsh(hessian).max()
    weights = np.zeros(x.shape[1])
    while True:
        updated = weights - step * (hessian @ weights - cov_xy)
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step * alpha * l1_ratio, 0
        )
        if np.abs(weights - prev_weights).max() < 1e-11 * step:
            return y.mean() - x.mean(axis=0) @ weights, weights


def fit_sparse_elastic_net(indices, y, alpha=0.5, l1_ratio=0.5):
    """Fit an elastic net on one-hot data too wide for a dense matrix and return the intercept and weights.

    Each row of `indices` lists the three features that are set to 1.
    """
    weights = np.zeros(indices.max() + 1)
    step = 1 / (3 + alpha)
    while True:
        residuals = weights[indices].sum(axis=1) - y
        gradient = np.bincount(
            indices.ravel(), np.repeat(residuals - residuals.mean(), 3)
        ) / len(y)
        updated = weights - step * (gradient + alpha * (1 - l1_ratio) * weights)
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step * alpha * l1_ratio, 0
        )
        if np.abs(weights - prev_weights).max() < 1e-9:
            return -residuals.mean(), weights


def tree(x, y, depth, min_leaf):
    """Fit a greedy regression tree and return its prediction for each training row."""
    best_split, best_gain = None, 1e-9
    for column in x.T if depth else ():
        for threshold in np.unique(column)[:-1]:
            left = column <= threshold
            gain = (
                len(y) * y.var()
                - left.sum() * y[left].var()
                - (~left).sum() * y[~left].var()
            )
            if min(left.sum(), (~left).sum()) >= min_leaf and gain > best_gain:
                best_split, best_gain = left, gain
    fitted = np.full(len(y), y.mean())
    for mask in () if best_split is None else (best_split, ~best_split):
        fitted[mask] = tree(x[mask], y[mask], depth - 1, min_leaf)
    return fitted


def boosting(x, y, depth, min_leaf, n_trees):
    """Return gradient-boosted predictions for the training rows, using a learning rate of 0.1 after the first tree."""
    fitted = tree(x, y, depth, min_leaf)
    for _ in range(n_trees - 1):
        fitted += 0.1 * tree(x, y - fitted, depth, min_leaf)
    return fitted


def errors(actual, predicted):
    """Compute the RMSE, MAE and R-squared."""
    error = np.asarray(predicted) - np.asarray(actual)
    mse = np.mean(error**2)
    return {
        "rmse": np.sqrt(mse),
        "mae": np.abs(error).mean(),
        "r2": 1 - mse / np.var(actual),
    }


def csv_records(text):
    """Parse CSV character by character and return the fields of each non-blank record.

    A record with an unterminated quote is returned as None.
    """
    records = []
    fields = [""]
    state = "start"
    is_blank = True
    text = text.removeprefix("\ufeff").removesuffix("\n") + "\n"
    for i, char in enumerate(text):
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else ("quoted", fields[-1] + char)
            )
        elif char == "\n":
            records += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
        elif char == ",":
            fields = [*fields, ""]
            state = "start"
            is_blank = False
        elif char == '"' and state != "plain":
            state, is_blank, fields[-1] = (
                "quoted",
                False,
                fields[-1] + '"' * (state == "closed"),
            )
        elif not text.startswith("\r\n", i):
            state, is_blank, fields[-1] = "plain", False, fields[-1] + char
    return records + [None] * (state == "quoted")
