"""The toxicity classifier: what the recurrent network reads, and how it learns from whole texts.

A word enters as its own embedding next to the pooled embeddings of its character n-grams, which
carry over to spellings that were never seen. A text is read in overlapping windows and is as toxic
as its worst one, so an insult at the end of a long page counts as much as one in a short post.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    hash_strings,
    offsets_to_segment_ids,
    expand_ranges,
    mix64,
)
from cartilha.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from cartilha.llm.words import tokenize_texts

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
NGRAM_SIZES = (3, 4, 5)
# Both embedding tables have 2 ** TABLE_BITS hashed rows. Row 0 is blank and stays so.
TABLE_BITS = 18
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12
WINDOW_BATCH_SIZE = 512
WORD_BATCH_SIZE = 8192
# A feature starts from its log odds once its G statistic is about this high, and from 0 otherwise.
SIGNIFICANCE = 16.0


class TrainingConfig(NamedTuple):
    """Each of the ``epochs`` finds every text's worst window, then takes ``steps`` on those."""

    epochs: int = 4
    steps: int = 40
    batch_size: int = 64
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 1


class ToxicityModel(NamedTuple):
    weights: Weights
    word_table: np.ndarray
    gram_table: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability, 0 if it has no words, and the first word of its worst window."""
        batch = _WindowBatch(texts)
        logits, worst = batch.worst_windows(self)
        scores = np.zeros(len(texts))
        starts = np.zeros(len(texts), np.int64)
        text = batch.window_text[worst]
        scores[text] = sigmoid(logits.astype(float))
        starts[text] = batch.window_starts[worst] - batch.bounds[text]
        return scores, starts


def fit(
    texts: Sequence[str], labels: Sequence[bool], training: TrainingConfig
) -> ToxicityModel:
    """Learn from labelled whole texts. Given one label only, or none, the model always says so."""
    random = np.random.default_rng(training.seed)
    tables = (np.zeros((1 << TABLE_BITS, EMBEDDING_SIZE), np.float32) for _ in range(2))
    model = ToxicityModel(
        init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, random), *tables
    )
    batch = _WindowBatch(pa.array(texts, pa.large_string()))
    labels = np.array(labels, bool)
    toxic = labels[np.unique(batch.window_text)]
    if toxic.all() or not toxic.any():
        model.weights["output"][:] = 0
        model.weights["output_bias"][:] = 10 if toxic.any() else -10
        return model

    _init_embeddings_from_log_odds(model, batch, labels)
    evidence = batch.vectors(model)[:, [0, EMBEDDING_SIZE]].sum(1)[batch.codes]
    reached = np.append(0, np.cumsum(evidence, dtype=float))
    worst = batch.highest(reached[batch.window_ends] - reached[batch.window_starts])
    optimizer = Adam(model.weights, training.learning_rate)
    half = training.batch_size // 2
    targets = np.repeat(np.float32([1, 0]), half)
    for done in range(training.epochs):
        if done:
            _, worst = batch.worst_windows(model)
        for _ in range(training.steps):
            windows = np.append(
                *(random.choice(worst[side], half) for side in (toxic, ~toxic))
            )
            _train_step(
                model, batch, windows, targets, optimizer, training.embedding_rate
            )
    return model


class _WindowBatch:
    """Texts as windows of codes into their distinct words, without case or outer punctuation."""

    def __init__(self, texts: pa.Array):
        words = tokenize_texts(texts)
        lower = pc.utf8_lower(words.vocabulary.cast(pa.string()))
        bare = pc.ascii_trim(lower, string.punctuation).dictionary_encode()
        self.vocabulary = bare.dictionary
        self.bounds = words.bounds
        self.codes = bare.indices.to_numpy()[words.codes]
        self.word_rows = _hashes_to_embedding_indices(hash_strings(self.vocabulary))

        lengths = np.diff(self.bounds)
        last_start = np.maximum(lengths - WINDOW_WORDS, 0)
        counts = (lengths > 0) * (1 - (-last_start // WINDOW_STRIDE))
        text = self.window_text = offsets_to_segment_ids(lengths_to_offsets(counts))
        offsets = WINDOW_STRIDE * expand_ranges(np.zeros_like(counts), counts)
        self.window_starts = self.bounds[text] + np.minimum(offsets, last_start[text])
        self.window_ends = np.minimum(
            self.window_starts + WINDOW_WORDS, self.bounds[text + 1]
        )

    def windows(self, which: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The codes of some windows by step, and a mask that is false after the end of a text."""
        at = self.window_starts[which] + np.arange(WINDOW_WORDS)[:, None]
        return self.codes.take(at, mode="clip"), at < self.window_ends[which]

    def gram_rows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table row of each size of n-gram at every character, and the bounds of the words."""
        framed = pc.binary_join_element_wise(" ", self.vocabulary.take(words), " ", "")
        bounds = lengths_to_offsets(pc.utf8_length(framed).to_numpy())
        characters = flatten_strings(framed)[0].tobytes().decode().encode("utf-32-le")
        characters = np.frombuffer(characters, np.uint32).astype(np.uint64)
        remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
        hashes, rows = np.zeros_like(characters), []
        for size in range(1, max(NGRAM_SIZES) + 1):
            hashes = mix64(hashes + np.roll(characters, 1 - size))
            if size in NGRAM_SIZES:
                rows.append(_hashes_to_embedding_indices(hashes) * (remaining >= size))
        return np.array(rows), bounds

    def slices(self) -> list[np.ndarray]:
        words = np.arange(len(self.vocabulary))
        return [
            words[start : start + WORD_BATCH_SIZE] for start in words[::WORD_BATCH_SIZE]
        ]

    def embed(self, model: ToxicityModel, words: np.ndarray) -> np.ndarray:
        rows, bounds = self.gram_rows(words)
        grams = np.add.reduceat(model.gram_table.take(rows, axis=0).sum(0), bounds[:-1])
        return np.hstack(
            [
                model.word_table[self.word_rows[words]],
                grams * _compute_ngram_scale(bounds),
            ]
        )

    def vectors(self, model: ToxicityModel) -> np.ndarray:
        vectors = np.empty((len(self.vocabulary), 2 * EMBEDDING_SIZE), np.float32)
        for words in self.slices():
            vectors[words] = self.embed(model, words)
        return vectors

    def worst_windows(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
        """Read all windows, and give the highest logit and its window for each text with words."""
        vectors = self.vectors(model)
        logits = np.empty(len(self.window_text), np.float32)
        for start in range(0, len(logits), WINDOW_BATCH_SIZE):
            these = slice(start, start + WINDOW_BATCH_SIZE)
            codes, mask = self.windows(these)
            inputs = vectors.take(codes, axis=0)
            inputs[~mask] = 0
            logits[these] = ForwardPass(model.weights, inputs, mask).logits
        worst = self.highest(logits)
        return logits[worst], worst

    def highest(self, values: np.ndarray) -> np.ndarray:
        firsts = np.unique(self.window_text, return_index=True)[1]
        return np.lexsort((-values, self.window_text))[firsts]


def _hashes_to_embedding_indices(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - TABLE_BITS), 1).view(np.int64)


def _compute_ngram_scale(bounds: np.ndarray) -> np.ndarray:
    return (np.diff(bounds) ** -0.5).astype(np.float32)[:, None]


def _init_embeddings_from_log_odds(
    model: ToxicityModel, batch: _WindowBatch, labels: np.ndarray
) -> None:
    """Set the first coordinate of each embedding to how much likelier it is in toxic texts.

    Labels say nothing about where in a text the offence is. From a random start the network would
    learn the training texts by their rare words before it found out.
    """
    size = len(batch.vocabulary)
    pairs = np.sort(
        offsets_to_segment_ids(batch.bounds).astype(np.int64) * size + batch.codes
    )
    text, word = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], size)
    in_texts = [
        np.bincount(word[labels[text] == label], minlength=size)
        for label in (True, False)
    ]
    by_word = np.array(
        [np.bincount(batch.word_rows, n, 1 << TABLE_BITS) for n in in_texts]
    )
    by_gram = np.zeros_like(by_word)
    for words in batch.slices():
        rows, bounds = batch.gram_rows(words)
        for counts, texts in zip(by_gram, in_texts):
            weights = np.tile(texts[words][offsets_to_segment_ids(bounds)], len(rows))
            counts += np.bincount(rows.ravel(), weights, len(counts))

    for table, counts in ((model.word_table, by_word), (model.gram_table, by_gram)):
        counts[:, 0] = 0
        shares = (counts.sum(1, keepdims=True) + 1) / (counts.sum() + 2)
        expected = np.maximum(shares * counts.sum(0), 1e-9)
        g_statistic = 2 * (counts * np.log(np.maximum(counts, 1e-9) / expected)).sum(0)
        toxic_rate, clean_rate = (counts + shares) / shares
        log_odds = np.maximum(np.log(toxic_rate / clean_rate) - 1, 0)
        table[:, 0] = log_odds * sigmoid(g_statistic - SIGNIFICANCE)


def _train_step(
    model: ToxicityModel,
    batch: _WindowBatch,
    windows: np.ndarray,
    targets: np.ndarray,
    optimizer: Adam,
    embedding_rate: float,
) -> None:
    """One step on the cross-entropy. Embeddings take plain steps, so that rare ones move little."""
    codes, mask = batch.windows(windows)
    words, codes = np.unique(codes, return_inverse=True)
    inputs = batch.embed(model, words)[codes.reshape(mask.shape)] * mask[..., None]
    reading = ForwardPass(model.weights, inputs, mask, learn=True)
    gradients, d_inputs = reading.gradients(
        (sigmoid(reading.logits) - targets) / len(targets)
    )
    optimizer.step(gradients)

    rows, bounds = batch.gram_rows(words)
    steps = np.zeros((len(words), 2 * EMBEDDING_SIZE), np.float32)
    _scatter_add(
        steps, codes.reshape(mask.shape)[mask], -embedding_rate * d_inputs[mask]
    )
    _scatter_add(model.word_table, batch.word_rows[words], steps[:, :EMBEDDING_SIZE])
    per_character = (steps[:, EMBEDDING_SIZE:] * _compute_ngram_scale(bounds))[
        offsets_to_segment_ids(bounds)
    ]
    for own in rows:
        _scatter_add(model.gram_table, own[own > 0], per_character[own > 0])


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    cells = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), cells.ravel(), values.ravel())
