"""A semi-Markov conditional random field over hashed features.

A token sequence is split into segments. Each segment is either a single non-entity token, which
scores zero, or an entity of bounded length, scored by summing its feature weights for its type.
Adjacent entities add a transition weight for their pair of types. Unlike in token-level tagging,
a feature can describe a whole span. See Sarawagi and Cohen, "Semi-Markov conditional random fields
for information extraction" (NIPS 2004).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 17


class Candidates(NamedTuple):
    """Candidate entity spans for one sequence, with one row of feature indices per span."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Segment(NamedTuple):
    """An entity span: start token, exclusive end token, type index and score."""

    start: int
    end: int
    type: int
    score: float = 0.0


@dataclass(frozen=True)
class SemiCrf:
    """Model parameters: ``weights`` by feature and type, ``transitions`` by adjacent type pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def contenders(self, candidates: Candidates) -> list[Segment]:
        """Score each span and type, pruning those that cannot be in an optimal segmentation."""
        scores = self.weights[candidates.features].sum(axis=1)
        max_transition_gain = sum(
            self.transitions.clip(0).max(axis=axis) for axis in (0, 1)
        )
        spans, types = np.nonzero(scores + max_transition_gain > 0)
        columns = (
            candidates.starts[spans],
            candidates.ends[spans],
            types,
            scores[spans, types],
        )
        return list(map(Segment, *(column.tolist() for column in columns)))

    def best_segmentation(self, segments: Sequence[Segment]) -> list[Segment]:
        """Return the highest-scoring set of non-overlapping ``segments`` by Viterbi decoding."""
        segments_by_start: dict[int, list[Segment]] = {}
        for segment in segments:
            segments_by_start.setdefault(segment.start, []).append(segment)
        # Each path is a (total score, last segment, previous path) tuple.
        paths_by_end: dict[int, list[tuple]] = {segment.end: [] for segment in segments}
        best_path = 0.0, None, None
        for boundary in sorted({*segments_by_start, *paths_by_end}):
            incoming_paths = paths_by_end.get(boundary, [])
            for segment in segments_by_start.get(boundary, []):
                options = [(best_path[0], best_path)] + [
                    (path[0] + self.transitions[path[1].type, segment.type], path)
                    for path in incoming_paths
                ]
                total, prev_path = max(options, key=lambda option: option[0])
                paths_by_end[segment.end].append(
                    (total + segment.score, segment, prev_path)
                )
            best_path = max([best_path, *incoming_paths], key=lambda path: path[0])
        selected = []
        while best_path[1]:
            _, segment, best_path = best_path
            selected.append(segment)
        return selected[::-1]


def fit(
    examples: Sequence[tuple[Candidates, Sequence[Segment]]],
    num_types: int,
    epochs: int = 3,
    batch_size: int = 64,
    lr: float = 0.4,
) -> SemiCrf:
    """Maximise the likelihood of the labelled entities with AdaGrad, keeping examples in order."""
    model = SemiCrf(
        np.zeros((1 << FEATURE_BITS, num_types)), np.zeros((num_types, num_types))
    )
    squared_grads = SemiCrf(
        np.ones_like(model.weights), np.ones_like(model.transitions)
    )
    batches = [
        _Batch(examples[i : i + batch_size], num_types)
        for i in range(0, len(examples), batch_size)
    ]
    for batch in batches * epochs:
        span_probs, expected_transitions = batch.expectations(model)
        residuals = np.repeat(
            span_probs - batch.true_spans, batch.features.shape[1], axis=0
        )
        gradient = np.column_stack(
            [np.bincount(batch.slots, column) for column in residuals.T]
        )
        squared_grads.weights[batch.used] += gradient**2
        model.weights[batch.used] -= (
            lr * gradient / np.sqrt(squared_grads.weights[batch.used])
        )
        gradient = expected_transitions - batch.true_touching
        squared_grads.transitions[:] += gradient**2
        model.transitions[:] -= lr * gradient / np.sqrt(squared_grads.transitions)
    return SemiCrf(model.weights.astype(np.float32), model.transitions)


class _Batch:
    """A mini-batch of short examples with their ground-truth span and transition counts."""

    def __init__(
        self, examples: Sequence[tuple[Candidates, Sequence[Segment]]], num_types: int
    ) -> None:
        spans = [candidates for candidates, _ in examples]
        self.starts, self.ends, self.features = map(np.concatenate, zip(*spans))
        self.owners = np.repeat(
            np.arange(len(spans)), [len(span.starts) for span in spans]
        )
        self.used, self.slots = np.unique(self.features.ravel(), return_inverse=True)
        self.true_spans = np.zeros((len(self.starts), num_types))
        self.true_touching = np.zeros((num_types, num_types))
        for example_idx, (_, entities) in enumerate(examples):
            type_by_end = {entity.end: entity.type for entity in entities}
            for start, end, entity_type, _ in entities:
                mask = (
                    (self.owners == example_idx)
                    & (self.starts == start)
                    & (self.ends == end)
                )
                if not mask.any():
                    raise ValueError("an example's entity is not among its candidates")
                self.true_spans[mask, entity_type] = 1
                if start in type_by_end:
                    self.true_touching[type_by_end[start], entity_type] += 1
        self.shape = len(spans), self.ends.max(initial=0) + 1, num_types + 1

    def expectations(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray]:
        """Compute typed span marginals and expected transition counts with forward-backward.

        ``alpha`` and ``beta`` are indexed by example, boundary and type; the last is non-entity.
        """
        potentials = np.exp(model.weights[self.features].sum(axis=1))
        exp_transitions = np.exp(np.pad(model.transitions, (0, 1)))
        max_len = self.shape[1] - 1
        alpha, beta = np.zeros((2, *self.shape))
        alpha[:, 0, -1] = beta[:, max_len, -1] = 1
        spans_by_start = [
            np.flatnonzero(self.starts == boundary) for boundary in range(max_len)
        ]
        span_alpha, span_beta = np.zeros((2, *potentials.shape))
        for boundary, spans in enumerate(spans_by_start):
            incoming = alpha[:, boundary] @ exp_transitions
            alpha[:, boundary + 1, -1] = incoming[:, -1]
            span_alpha[spans] = incoming[self.owners[spans], :-1]
            alpha[self.owners[spans], self.ends[spans], :-1] += (
                span_alpha[spans] * potentials[spans]
            )
        for boundary, spans in reversed(list(enumerate(spans_by_start))):
            beta[:, boundary, -1] = beta[:, boundary + 1].sum(axis=1)
            span_beta[spans] = (
                beta[self.owners[spans], self.ends[spans]] @ exp_transitions[:-1].T
            )
            np.add.at(
                beta[:, boundary, :-1],
                self.owners[spans],
                potentials[spans] * span_beta[spans],
            )
        normalizers = alpha[:, max_len].sum(axis=1)
        transition_counts = (
            np.einsum("ebi,ebj->ij", alpha / normalizers[:, None, None], beta)
            * exp_transitions
        )
        return (
            span_alpha * potentials * span_beta / normalizers[self.owners, None],
            transition_counts[:-1, :-1],
        )
