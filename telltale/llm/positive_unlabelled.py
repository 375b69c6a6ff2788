"""Non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) of a sparse linear model."""

from dataclasses import dataclass

import numpy as np

from telltale.llm.training import Adam, sigmoid


@dataclass(frozen=True)
class SparseExamples:
    """A sparse feature matrix in coordinate (COO) format, with positive and unlabelled sample weights per row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int
    positive: np.ndarray
    unlabelled: np.ndarray


def compute_corrected_risk(
    logits: np.ndarray, examples: SparseExamples, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk estimate under the sigmoid loss, and the training gradient for each logit.

    Unlabelled examples are treated as negatives but include a fraction ``prior`` of positives, whose loss is
    subtracted. A true risk can't be negative, so a negative-class estimate below zero means the model is
    overfitting the positives. That term is then clamped to zero and its gradient is reversed.
    """
    positive_weights = prior * examples.positive / examples.positive.sum()
    negative_weights = (
        examples.unlabelled / examples.unlabelled.sum() - positive_weights
    )
    probs = sigmoid(logits)
    positive_risk = positive_weights @ (1 - probs)
    negative_risk = negative_weights @ probs
    sigmoid_grad = probs * (1 - probs)
    if negative_risk < 0:
        return positive_risk, -negative_weights * sigmoid_grad
    return (
        positive_risk + negative_risk,
        (negative_weights - positive_weights) * sigmoid_grad,
    )


def fit_linear_model(
    examples: SparseExamples, prior: float, l1_penalty: float, steps: int = 500
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise the corrected risk plus ``l1_penalty`` times the sum of the weights.

    Weights are constrained to be non-negative, so no feature can cancel out the evidence from another.
    """
    parameters = np.append(np.zeros(examples.n_columns), np.log(prior / (1 - prior)))
    optimizer = Adam(rate=0.1)
    best_parameters = parameters
    best_objective = np.inf
    for _ in range(steps):
        weights, bias = parameters[:-1], parameters[-1]
        logits = bias + np.bincount(
            examples.rows,
            weights[examples.columns] * examples.values,
            len(examples.positive),
        )
        risk, logit_grads = compute_corrected_risk(logits, examples, prior)
        if (objective := risk + l1_penalty * weights.sum()) < best_objective:
            best_parameters = parameters
            best_objective = objective
        gradient = np.bincount(
            examples.columns,
            logit_grads[examples.rows] * examples.values,
            examples.n_columns,
        )
        parameters = parameters + optimizer.change(
            np.append(gradient + l1_penalty, logit_grads.sum())
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return best_parameters[:-1], float(best_parameters[-1])
