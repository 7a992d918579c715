"""A convolutional text classifier in numpy.

Word embeddings are concatenated from several small tables, each indexed by a different hash, so no
vocabulary is needed and two words rarely collide in every table. The last table is keyed on the
word's prefix, which generalises to other forms of the word. Filters of several widths are convolved
over the embeddings, followed by global max pooling and a logistic output layer (Kim,
"Convolutional neural networks for sentence classification", EMNLP 2014).

Max pooling propagates the gradient to one window per filter, so a randomly initialised model rarely
finds the few informative words in a long text. As in Kim's two-channel model, one dimension per
table is therefore static: the log-count ratio of its words in positive versus negative texts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_digest

TABLES = 3
BUCKET_BITS = 18
NUMBERS_PER_TABLE = 4
STEM_LETTERS = 6
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Number of windows whose activations are held in memory at once.
WINDOWS_AT_ONCE = 1 << 15

_WORD = re.compile(r"\w+")
_VECTOR = TABLES * NUMBERS_PER_TABLE
_SPAN = max(FILTER_WIDTHS)
_PADDING = TABLES << BUCKET_BITS
_WIDTHS = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
# All filters are padded to the maximum width; this mask selects each filter's active weights.
_TAPS = np.arange(_SPAN * _VECTOR) < _WIDTHS[:, None] * _VECTOR


def word_hashes(data: bytes) -> np.ndarray:
    """Hash each lowercased word of UTF-8 text to one integer packing its bucket in every table."""

    def hash_strings(strings: list[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(xxh3_64_digest, map(str.encode, strings))), np.int64
        )

    words = _WORD.findall(data.decode(errors="replace").lower())
    stems = [word[:STEM_LETTERS] for word in words]
    word_mask = (1 << (TABLES - 1) * BUCKET_BITS) - 1
    return hash_strings(words) & word_mask | hash_strings(stems) & ~word_mask


@dataclass
class TextCnn:
    """The weights of the network."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, hashes: np.ndarray) -> float:
        """Return the positive-class probability for a text, given its ``word_hashes``."""
        pooled = np.zeros(len(self.filters), np.float32)
        for start in range(0, len(hashes), WINDOWS_AT_ONCE):
            rows = _embedding_indices(
                hashes[start : start + WINDOWS_AT_ONCE + _SPAN - 1]
            )
            activations = self.filters @ self.windows(rows)[:WINDOWS_AT_ONCE].T
            pooled = np.maximum(pooled, activations.max(axis=1) + self.filter_biases)
        return self.probability(pooled)

    def windows(self, rows: np.ndarray, ratios: np.ndarray | None = None) -> np.ndarray:
        """Concatenate embeddings per sliding window; ``ratios`` overrides the static channel."""
        vectors = self.embeddings.take(rows, axis=0)
        if ratios is not None:
            vectors[..., 0] = ratios.take(rows)
        vectors = vectors.reshape(len(rows), _VECTOR)
        num_words = len(rows) - _SPAN + 1
        return np.hstack([vectors[shift : shift + num_words] for shift in range(_SPAN)])

    def probability(self, pooled: np.ndarray) -> float:
        """Apply the logistic output layer to the max-pooled activations."""
        logit = float(pooled @ self.output + self.output_bias[0])
        return float(np.exp(-np.logaddexp(0, -logit)))


def fit(
    texts: Sequence[np.ndarray],
    labels: Sequence[int],
    steps: int = 500,
    batch: int = 32,
    lr: float = 0.02,
    seed: int = 0,
) -> TextCnn:
    """Train on the ``word_hashes`` of ``texts`` by backpropagation with class-balanced batches.

    If either class has no words, nothing can be learned and the model scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    texts_by_class = [
        [t for t, y in zip(texts, labels) if y == label and len(t)] for label in (0, 1)
    ]
    model = _init_model(rng)
    if not all(texts_by_class):
        model.output[:] = model.output_bias[:] = 0
        return model

    model.embeddings[:, 0], *leave_one_out_ratios = _log_ratios(texts_by_class)
    params = model.filters, model.filter_biases, model.output, model.output_bias
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        decayed_lr = lr * (1 - step / (steps + 1))
        gradients = [
            _backpropagate(
                model, class_texts[idx], label, leave_one_out_ratios[label], decayed_lr
            )
            for label, class_texts in enumerate(texts_by_class)
            for idx in rng.integers(len(class_texts), size=batch // 2)
        ]
        # Adam update.
        for param, m, v, example_grads in zip(
            params, first_moments, second_moments, zip(*gradients)
        ):
            gradient = np.mean(example_grads, axis=0)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-3
            param -= decayed_lr * m / (1 - 0.9**step) / denominator
    return model


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    """Return each word's row index in each embedding table, padded for the trailing windows."""
    tables = np.arange(TABLES)
    rows = np.full((len(hashes) + _SPAN - 1, TABLES), _PADDING)
    buckets = (hashes[:, None] >> tables * BUCKET_BITS) & ((1 << BUCKET_BITS) - 1)
    rows[: len(hashes)] = buckets + (tables << BUCKET_BITS)
    return rows


def _init_model(rng: np.random.Generator) -> TextCnn:
    """Initialise a network in which every second filter averages the static channel.

    The rest start with random weights on the trainable channel, so they can learn phrases made of
    individually neutral words.
    """
    embeddings = 0.02 * rng.standard_normal(
        (_PADDING + 1, NUMBERS_PER_TABLE), np.float32
    )
    embeddings[:, 0] = embeddings[_PADDING] = 0
    uses_static = np.arange(len(_WIDTHS)) % 2 == 0
    filters = rng.normal(0, np.where(uses_static, 0.05, 0.3)[:, None], _TAPS.shape)
    filters[:, ::NUMBERS_PER_TABLE] = (uses_static / (TABLES * _WIDTHS))[:, None]
    biases = -rng.uniform(0, 1.5, len(_WIDTHS)) * uses_static / _WIDTHS
    params = filters * _TAPS, biases, np.full(len(_WIDTHS), 0.2), np.array([-3.0])
    return TextCnn(embeddings, *(param.astype(np.float32) for param in params))


def _log_ratios(texts_by_class: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Return the static channel's log ratios, then the negative and positive leave-one-out ratios.

    During training, each text uses ratios that exclude its own counts. Otherwise its rare words
    would leak its label, which never happens for unseen text.
    """
    negative, positive = counts = np.zeros((2, _PADDING + 1), np.float32)
    for class_counts, class_texts in zip(counts, texts_by_class):
        for hashes in class_texts:
            class_counts[_embedding_indices(hashes)[: len(hashes)]] += 1
    odds = positive.sum() / negative.sum()

    def log_ratio(neg_counts: np.ndarray, pos_counts: np.ndarray) -> np.ndarray:
        return np.log1p(pos_counts.clip(0)) - np.log1p(odds * neg_counts.clip(0))

    return [
        log_ratio(negative, positive),
        log_ratio(negative - 1, positive),
        log_ratio(negative, positive - 1),
    ]


def _backpropagate(
    model: TextCnn, hashes: np.ndarray, label: int, ratios: np.ndarray, lr: float
) -> tuple[np.ndarray, ...]:
    """Update one text's embeddings by SGD on the log loss; return the other weights' gradients."""
    rows = _embedding_indices(hashes)
    windows = model.windows(rows, ratios)
    activations = model.filters @ windows.T
    max_indices = activations.argmax(axis=1)
    pooled = np.maximum(activations.max(axis=1) + model.filter_biases, 0)
    error = model.probability(pooled) - label
    conv_grad = error * model.output * (pooled > 0)

    active_rows = rows[max_indices[:, None] + np.arange(_SPAN)].ravel()
    updates = (-lr * conv_grad[:, None] * model.filters).reshape(-1, NUMBERS_PER_TABLE)
    updates[:, 0] = updates[active_rows == _PADDING] = 0
    np.add.at(model.embeddings, active_rows, updates)
    return (
        conv_grad[:, None] * windows[max_indices] * _TAPS,
        conv_grad,
        error * pooled,
        np.array([error]),
    )
