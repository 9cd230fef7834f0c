"""Brute-force reference implementations for checking the operators."""

import numpy as np


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def nearest(points: np.ndarray, query_index: int, k: int) -> list[int]:
    squared_distances = ((points - points[query_index]) ** 2).sum(axis=1).round(8)
    return [
        int(i) for i in np.argsort(squared_distances, kind="stable") if i != query_index
    ][:k]
