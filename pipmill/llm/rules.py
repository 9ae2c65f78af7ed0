"""Fit a sparse rule ensemble to a sample of bounded size.

The method is from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every path
from the root of a boosted tree is a candidate rule, and lasso regression selects a sparse subset.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 128
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    """Adds ``weight`` to the log-odds of a row that meets all ``conditions``."""

    conditions: tuple[Condition, ...]
    weight: float


Path = tuple[Condition, ...]


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    penalty: float,
) -> tuple[float, list[Rule]]:
    """Return the fitted intercept and the nonzero-weight rules, by descending absolute weight.

    Unless both classes are present, there are no rules and the intercept is the log-odds of the
    smoothed base rate.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    paths = (
        _fit_tree_paths(features, labels, prior, n_trees, depth)
        if len(set(labels)) > 1
        else []
    )
    if not paths:
        return prior, []
    # Deduplicate paths that match the same rows, keeping the shortest.
    paths_by_mask = {}
    for path in sorted(paths, key=len):
        paths_by_mask.setdefault(
            np.packbits(_matches_conditions(features, path)).tobytes(), path
        )
    paths = list(paths_by_mask.values())
    rule_matrix = np.column_stack(
        [_matches_conditions(features, path) for path in paths]
    )
    intercept, weights = _fit_lasso_logistic(rule_matrix, labels, prior, penalty)
    rules = [Rule(path, float(w)) for path, w in zip(paths, weights, strict=True) if w]
    return intercept, sorted(rules, key=lambda rule: -abs(rule.weight))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _matches_conditions(features: dict[str, np.ndarray], path: Path) -> np.ndarray:
    return np.logical_and.reduce(
        [(features[c.feature] > c.threshold) == c.above for c in path]
    )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between quantiles, so no threshold lies exactly on the edge of a class."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _NUM_BINS + 1), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _fit_tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
) -> list[Path]:
    """Fit boosted trees, each on a random half of the features, and return the path to every node."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    paths = []
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        stack = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            splits = [
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in (sampled_features if len(path) < depth else ())
            ]
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= 1e-9:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for above in (False, True):
                other_conditions = [
                    c for c in path if (c.feature, c.above) != (name, above)
                ]
                condition = Condition(name, above, float(thresholds[name][split_bin]))
                paths.append(tuple(sorted([*other_conditions, condition])))
                stack.append(
                    ((*path, condition), rows[(bins[name][rows] > split_bin) == above])
                )
    return paths


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the maximum second-order gain in log-likelihood and the bin after which to split."""
    cum_resid = np.bincount(bins, residuals).cumsum()
    cum_hess = np.bincount(bins, hessians).cumsum()
    scores = cum_resid**2 / (cum_hess + 1) + (cum_resid[-1] - cum_resid) ** 2 / (
        cum_hess[-1] - cum_hess + 1
    )
    best_bins = np.flatnonzero(scores == scores.max())
    return float(scores.max() - scores[-1]), int(best_bins[len(best_bins) // 2])


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, intercept: float, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimize mean log loss plus ``penalty`` times the L1 norm of the weights, using FISTA."""
    support = rule_matrix.mean(axis=0, dtype=np.float32)
    design = np.column_stack(
        [np.ones(len(rule_matrix), np.float32), rule_matrix - support]
    )
    labels = labels.astype(np.float32)
    step_size = 4 / np.linalg.eigvalsh(design.T @ design / len(design))[-1]
    shrinkage = np.float32([0] + [step_size * penalty] * len(support))
    weights = lookahead = np.float32([intercept] + [0] * len(support))
    for iteration in range(2000):
        prox_input = lookahead - step_size * (
            design.T @ (_sigmoid(design @ lookahead) - labels)
        ) / len(design)
        new_weights = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - shrinkage, 0
        )
        converged = np.abs(new_weights - lookahead).max() < step_size * penalty / 50
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
        if converged:
            break
    return float(weights[0] - weights[1:] @ support), weights[1:]
