"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for tagging token spans.

States use BIO encoding: state 0 is outside any span, and span kind k has begin state 2k + 1 and inside
state 2k + 2. Each line is an independent sequence, and each time step is vectorised across the batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from telltale.llm.pii_patterns import Span
from telltale.llm.training import Adam
from telltale.llm.word_shapes import Tokens

# Each template is an (attribute, offset from the current token) pair.
FEATURE_TEMPLATES = (
    *(("shape", offset) for offset in (-1, 0, 1)),
    *(("shape_pair", offset) for offset in (0, 1, 2)),
    *(("run", offset) for offset in (-1, 0, 1)),
    *(("word", offset) for offset in (-3, -2, -1, 0, 1, 2)),
)
FORBIDDEN_TRANSITION_SCORE = -1e4
MIN_OCCURRENCES = 3
MISSING_KEY = np.uint64(2**64 - 1)


class PackedSequences:
    """Time-major layout for a batch of lines: all first tokens (longest line first), then all second tokens, and so on."""

    def __init__(self, line_no: np.ndarray):
        line_starts = np.flatnonzero(np.diff(line_no, prepend=-1))
        lengths = np.diff(line_starts, append=len(line_no))
        positions = np.arange(len(line_no)) - np.repeat(line_starts, lengths)
        bounds = np.r_[0, np.cumsum(np.bincount(positions))]
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self.slot = bounds[positions] + np.repeat(ranks, lengths)
        self.first = slice(0, len(line_starts))
        offsets = bounds.tolist()
        # For each time step, the (previous, current) token slices of the lines that are still active.
        self.steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(offsets, offsets[1:], offsets[2:])
        ]

    def arranged(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return emissions in time-major order, adding the transition from the outside state at each line start."""
        scores = np.empty_like(emissions)
        scores[self.slot] = emissions
        scores[self.first] += transitions[0]
        return scores


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> np.ndarray:
    """Return each token's state on the highest-scoring path for its line."""
    scores = sequences.arranged(emissions, transitions)
    for previous, current in sequences.steps:
        best_scores = (scores[previous].T[:, None, :] + transitions[:, :, None]).max(
            axis=0
        )
        # Keep scores relative to the outside state to avoid losing precision on long lines.
        scores[current] += (best_scores - best_scores[0]).T
    states = scores.argmax(axis=1)
    incoming = np.ascontiguousarray(transitions.T)
    for previous, current in reversed(sequences.steps):
        states[previous] = (scores[previous] + incoming[states[current]]).argmax(axis=1)
    return states[sequences.slot]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token state marginals and expected transition counts with the forward-backward algorithm."""
    scores = sequences.arranged(emissions, transitions).astype(np.float64)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    counts = np.zeros_like(exp_transitions)
    scale = np.ones((len(exp_scores), 1))
    forward[sequences.first] /= forward[sequences.first].sum(axis=1, keepdims=True)
    for previous, current in sequences.steps:
        forward[current] *= forward[previous] @ exp_transitions
        scale[current] = forward[current].sum(axis=1, keepdims=True)
        forward[current] /= scale[current]
    for previous, current in reversed(sequences.steps):
        weighted_backward = exp_scores[current] * backward[current] / scale[current]
        backward[previous] = weighted_backward @ exp_transitions.T
        counts += forward[previous].T @ weighted_backward
    marginals = forward * backward
    counts *= exp_transitions
    counts[0] += marginals[sequences.first].sum(axis=0)
    return marginals[sequences.slot], counts


@dataclass(frozen=True)
class SpanTagger:
    """CRF span tagger. ``known`` holds each attribute's sorted vocabulary, ``tables`` each template's key-by-state weights."""

    kinds: tuple[str, ...]
    known: dict[str, np.ndarray]
    tables: list[np.ndarray]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        steps: int = 50,
        l2_penalty: float = 0.1,
    ) -> "SpanTagger":
        """Maximise the L2-regularised likelihood of the labelled spans. If there are none, the tagger predicts no spans."""
        tokens = Tokens.of(texts)
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )
        n_states = 2 * len(kinds) + 1
        vocabularies = {
            name: _get_frequent_keys(keys) for name, keys in tokens.attributes().items()
        }
        tables = [
            np.zeros((len(vocabularies[name]) + 2, n_states), np.float32)
            for name, _ in FEATURE_TEMPLATES
        ]
        states = _spans_to_states(tokens, spans, kinds)
        tagger = cls(
            kinds,
            vocabularies,
            tables,
            np.where(
                _get_allowed_transitions(n_states), 0, FORBIDDEN_TRANSITION_SCORE
            ).astype(np.float32),
        )
        if states.any():
            tagger._train(tokens, states, steps, l2_penalty)
        return tagger

    def tag(self, texts: Sequence[str], span_cost: float = 0.0) -> list[list[Span]]:
        """Predict each text's spans, sorted by start offset. ``span_cost`` is the log-odds penalty for starting a span."""
        tokens = Tokens.of(texts)
        emissions = self._emissions(self._features(tokens))
        emissions[:, 1::2] -= span_cost
        states = viterbi(emissions, self.transitions, PackedSequences(tokens.line_no))
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for first, last in _runs(states):
            span = Span(
                self.kinds[states[first] // 2],
                int(tokens.start[first]),
                int(tokens.end[last]),
            )
            spans_by_text[tokens.text_no[first]].append(span)
        return spans_by_text

    def _features(self, tokens: Tokens) -> list[np.ndarray]:
        """Return each token's weight table row per template. Row 0 is the line boundary and row 1 is out-of-vocabulary."""
        rows = {}
        for name, keys in tokens.attributes().items():
            indices = np.searchsorted(self.known[name], keys)
            rows[name] = np.where(
                np.append(self.known[name], MISSING_KEY)[indices] == keys,
                indices + 2,
                1,
            )
        return [
            tokens.shifted(rows[name], offset) for name, offset in FEATURE_TEMPLATES
        ]

    def _emissions(self, features: list[np.ndarray]) -> np.ndarray:
        total = np.zeros((len(features[0]), len(self.transitions)), np.float32)
        for table, rows in zip(self.tables, features):
            total += table.take(rows, axis=0)
        return total

    def _train(
        self, tokens: Tokens, states: np.ndarray, steps: int, l2_penalty: float
    ) -> None:
        sequences = PackedSequences(tokens.line_no)
        features = self._features(tokens)
        n_states = len(self.transitions)
        allowed = _get_allowed_transitions(n_states)
        observed = np.zeros(self.transitions.shape)
        np.add.at(observed, (tokens.shifted(states, -1), states), 1)
        parameters = [*self.tables, self.transitions]
        optimizers = [Adam(rate=0.15) for _ in parameters]
        for _ in range(steps):
            errors, expected = forward_backward(
                self._emissions(features), self.transitions, sequences
            )
            errors[np.arange(len(states)), states] -= 1
            errors_by_state = np.ascontiguousarray(errors.T)
            gradients = [
                np.stack(
                    [
                        np.bincount(rows, column, len(table))
                        for column in errors_by_state
                    ],
                    axis=1,
                )
                + l2_penalty * table
                for table, rows in zip(self.tables, features)
            ]
            gradients.append(
                allowed * (expected - observed + l2_penalty * self.transitions)
            )
            for values, optimizer, gradient in zip(parameters, optimizers, gradients):
                values += optimizer.change(gradient)
            # Cap self-transitions at the outside state's score so that only token evidence extends a span, even on long lines.
            np.fill_diagonal(
                self.transitions,
                np.minimum(self.transitions.diagonal(), self.transitions[0, 0]),
            )


def _runs(states: np.ndarray) -> list[tuple[int, int]]:
    """Return the first and last token index of each span."""
    starts = np.flatnonzero(states % 2)
    boundaries = np.append(
        np.flatnonzero((states == 0) | (states % 2 == 1)), len(states)
    )
    return list(
        zip(
            starts.tolist(),
            (boundaries[np.searchsorted(boundaries, starts, "right")] - 1).tolist(),
        )
    )


def _get_frequent_keys(keys: np.ndarray) -> np.ndarray:
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys[counts >= MIN_OCCURRENCES]


def _get_allowed_transitions(n_states: int) -> np.ndarray:
    """Return the valid BIO transition mask. An inside state must follow a begin or inside state of the same kind."""
    from_state, to_state = np.indices((n_states, n_states))
    return (
        (to_state == 0)
        | (to_state % 2 == 1)
        | (from_state == to_state)
        | (from_state == to_state - 1)
    )


def _spans_to_states(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    span_ids = np.zeros(len(tokens), np.int64)
    begin_states = [0]
    bounds = np.searchsorted(tokens.text_no, np.arange(len(spans) + 1))
    for text_spans, low, high in zip(spans, bounds, bounds[1:]):
        for span in text_spans:
            overlaps = (tokens.end[low:high] > span.start) & (
                tokens.start[low:high] < span.end
            )
            span_ids[low:high][overlaps] = len(begin_states)
            begin_states.append(2 * kinds.index(span.kind) + 1)
    return np.array(begin_states)[span_ids] + (
        (span_ids > 0) & (span_ids == tokens.shifted(span_ids, -1))
    )
