"""A class-based trigram language model (Brown et al., 1992), trained and applied on Spark.

P(word | history) = P(class | previous two classes) * P(word | class). Classes come from exchange
clustering, which moves each word to the class that most increases the class bigram likelihood. The
most frequent words dominate the classes, so they are reassigned one at a time until convergence.
Rarer words barely affect a class, so they are all reassigned in parallel, on the shards that hold
their counts.

Counts cover all training documents, and every word has its own count and class. Only tables over
classes and the most frequent words are collected to the driver. Words are identified by 64-bit
hashes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    Columns,
    lengths_to_offsets,
    hash_strings,
    offsets_to_segment_ids,
    run_start_mask,
)
from cartilha.llm.blocks import BLOCK_BYTES, Block, Blocks, pack_entries
from cartilha.llm.documents import long_column, text_column
from cartilha.llm.words import pack_codes, unpack_codes, tokenize_texts
from cartilha.sources.scratch import materialize

# The end-of-text token has its own class. Words start in the rare class; unknown words stay there.
END, RARE = 0, 1
END_HASH = 0
PSEUDO_COUNT = 0.5
MAX_EXCHANGE_PASSES = 10
WORDS_PER_BATCH = 16_384

WORD_COUNT_DTYPE = np.dtype([("word", "<u8"), ("count", "<u4")])
CONTEXT_COUNT_DTYPE = np.dtype([("word", "<u8"), ("context", "<u2"), ("count", "<u4")])
LEXICON_ENTRY_DTYPE = np.dtype([("count", "<i8"), ("group", "u1")])


class ClusteringConfig(NamedTuple):
    """Exchange clustering settings.

    ``classes`` must be between 3 and 255. The top ``frequent_words`` words are reassigned one at a
    time, at quadratic cost. Each of the ``sweeps`` reassigns all other words that occur at least
    ``min_count`` times.
    """

    classes: int = 48
    frequent_words: int = 1000
    sweeps: int = 1
    min_count: int = 2


def score_with_class_model(
    docs: DataFrame,
    held_out: Column | None = None,
    config: ClusteringConfig = ClusteringConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, and score every document.

    Tokens are the ASCII-lowercased words plus one end token. ``score`` is the model's log10
    probability of the text and ``perplexity`` is the per-token perplexity. ``base_score`` is the
    log10 probability under a unigram model with add-0.5 smoothing over the same vocabulary: all
    known tokens plus one unknown token.

    Returns one row per input row; duplicate rows are counted each time. A null or empty text
    consists of only the end token. A null ``held_out`` is treated as false. With no training
    documents, all tokens are unknown and both scores are 0.
    """
    if not 3 <= config.classes <= 255 or config.sweeps < 1:
        raise ValueError("There must be 3 to 255 classes and at least one sweep")
    held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    input_df = docs.select(long_column(), held_out.alias("held_out"), text_column())
    blocks = Blocks(input_df, block_bytes, _tokenize)

    vocabulary_df = materialize(
        blocks.aggregate(_count_words, _sum_word_counts, "word long, count long")
    )
    total_tokens, vocabulary_size = vocabulary_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    frequent_classes = _cluster_frequent_words(blocks, vocabulary_df, config)

    lexicon_df = None
    trigrams = _count_class_trigrams(
        blocks, frequent_classes, lexicon_df, config.classes
    )
    for _ in range(config.sweeps):
        lexicon_df = materialize(
            _reassign_word_classes(
                blocks, frequent_classes, lexicon_df, trigrams.sum(0), config
            )
        )
        trigrams = _count_class_trigrams(
            blocks, frequent_classes, lexicon_df, config.classes
        )
    transitions, class_sizes = compute_smoothed_transitions(trigrams)

    def score_block(block: Block) -> Columns:
        tokens = _BlockTokens(block)
        entries = _read_lexicon_entries(block)
        counts = entries["count"]
        class_ids = np.where(counts > 0, entries["group"], RARE)
        log_emissions = np.log10(
            np.maximum(counts, PSEUDO_COUNT) / class_sizes[class_ids]
        )
        log_unigrams = np.log10(
            (counts + PSEUDO_COUNT)
            / (total_tokens + PSEUDO_COUNT * (vocabulary_size + 1))
        )
        log_transitions = np.log10(transitions[tokens.with_history(class_ids, 2)])
        scores = tokens.sums(log_transitions + log_emissions[tokens.codes])
        lengths = np.diff(tokens.bounds)
        return {
            **block.columns,
            "n_tokens": lengths,
            "n_known": tokens.sums((counts > 0).astype(np.int64)[tokens.codes]),
            "train_tokens": np.full(len(lengths), total_tokens),
            "base_score": tokens.sums(log_unigrams[tokens.codes]),
            "score": scores,
            "perplexity": 10 ** (-scores / lengths),
        }

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, perplexity double"
    )
    return blocks.map(score_block, schema, lexicon_df)


def run_exchange_clustering(bigrams: np.ndarray, num_classes: int) -> np.ndarray:
    """Assign a class to each word in a bigram count matrix (Martin, Liermann and Ney, 1998).

    The first two entries represent the end token and the pooled rare words; their classes are fixed.
    """
    movable_words = np.arange(RARE + 1, len(bigrams))
    class_ids = np.append(
        [END, RARE], RARE + 1 + np.arange(len(movable_words)) % (num_classes - RARE - 1)
    )
    membership = np.eye(num_classes)[class_ids]
    class_bigrams = membership.T @ bigrams @ membership
    word_counts = bigrams.sum(0)
    class_sizes = class_bigrams.sum(0)

    def x_log_x(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1))

    def reassign_word(word: int) -> bool:
        self_count = bigrams[word, word]
        old_class = class_ids[word]
        next_counts, prev_counts = (
            np.bincount(class_ids, matrix[word], num_classes)
            for matrix in (bigrams, bigrams.T)
        )
        next_counts[old_class] -= self_count
        prev_counts[old_class] -= self_count

        def update_counts(class_id: int, sign: int) -> None:
            class_bigrams[class_id] += sign * next_counts
            class_bigrams[:, class_id] += sign * prev_counts
            class_bigrams[class_id, class_id] += sign * self_count
            class_sizes[class_id] += sign * word_counts[word]

        update_counts(old_class, -1)
        baseline = x_log_x(class_bigrams)
        pair_gains = (
            x_log_x(class_bigrams + next_counts)
            - baseline
            + x_log_x(class_bigrams.T + prev_counts)
            - baseline.T
        )
        np.fill_diagonal(
            pair_gains,
            x_log_x(class_bigrams.diagonal() + next_counts + prev_counts + self_count)
            - baseline.diagonal(),
        )
        gains = pair_gains.sum(1) - 2 * (
            x_log_x(class_sizes + word_counts[word]) - x_log_x(class_sizes)
        )
        best_class = RARE + 1 + gains[RARE + 1 :].argmax()
        class_ids[word] = (
            best_class if gains[best_class] > gains[old_class] + 1e-6 else old_class
        )
        update_counts(class_ids[word], 1)
        return class_ids[word] != old_class

    for _ in range(MAX_EXCHANGE_PASSES):
        if not sum(map(reassign_word, movable_words)):
            break
    return class_ids.astype(np.uint8)


def compute_smoothed_transitions(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return P(class | previous two classes) and class token counts, including the unknown word.

    Each n-gram order uses the next lower order as a Dirichlet prior, weighted at one token per class.
    """
    class_sizes = trigrams.sum((0, 1))
    prior_strength = len(trigrams)
    class_sizes[RARE] += PSEUDO_COUNT
    estimate = class_sizes / class_sizes.sum()
    for counts in (trigrams.sum(0), trigrams):
        estimate = (counts + prior_strength * estimate) / (
            counts.sum(-1, keepdims=True) + prior_strength
        )
    return estimate, class_sizes


class _BlockTokens:
    """The tokens of a stored block, dictionary-encoded as indices into its distinct ``words``."""

    def __init__(self, block: Block):
        self.words, self.bounds = (
            block.columns[name].to_numpy() for name in ("words", "bounds")
        )
        self.codes = unpack_codes(block.columns["codes"])
        held_out = block.columns["held_out"].to_numpy(zero_copy_only=False)
        self.training = ~held_out[offsets_to_segment_ids(self.bounds)]

    def with_history(
        self, labels: np.ndarray, history_length: int
    ) -> tuple[np.ndarray, ...]:
        """Return each token's preceding labels, then its own. Texts are left-padded with ``END``."""
        sequences = [labels[self.codes]]
        for _ in range(history_length):
            sequences.insert(0, np.roll(sequences[0], 1))
            sequences[0][self.bounds[:-1]] = END
        return tuple(sequences)

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


class _WordLabels(NamedTuple):
    """A small word-to-label lookup table, sorted by hash. Missing words default to ``RARE``."""

    words: np.ndarray
    labels: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.words, words) % len(self.words)
        return np.where(self.words[indices] == words, self.labels[indices], RARE)


def _tokenize(columns: Columns) -> Columns:
    words = tokenize_texts(columns["text"])
    hashes = np.append(hash_strings(words.vocabulary), np.uint64(END_HASH))
    terminated_codes = np.insert(words.codes, words.bounds[1:], len(hashes) - 1)
    order, codes = pack_codes(terminated_codes, len(hashes))
    return {
        "doc_id": columns["doc_id"],
        "held_out": columns["held_out"],
        "bounds": lengths_to_offsets(np.diff(words.bounds) + 1),
        "words": hashes[order],
        "codes": codes,
    }


def _get_word_hashes(block: Block) -> np.ndarray:
    return block.columns["words"].to_numpy()


def _count_words(block: Block) -> tuple[np.ndarray, pa.Array]:
    tokens = _BlockTokens(block)
    counts = np.bincount(tokens.codes[tokens.training], minlength=len(tokens.words))
    order = np.argsort(tokens.words)
    order = order[counts[order] > 0]
    return tokens.words[order], pack_entries(
        WORD_COUNT_DTYPE, word=tokens.words[order], count=counts[order]
    )


def _sum_word_counts(data: np.ndarray) -> Columns:
    counts = data.view(WORD_COUNT_DTYPE)
    words, word_ids = np.unique(counts["word"], return_inverse=True)
    return {
        "word": words.view(np.int64),
        "count": np.bincount(word_ids, counts["count"]).astype(int),
    }


def _count_ngrams(
    blocks: Blocks,
    get_labels: Callable[[Block], np.ndarray],
    shape: tuple[int, ...],
    joined_df: DataFrame | None = None,
) -> np.ndarray:
    """Count word-label n-grams in the training data. The result size depends only on ``shape``."""

    def count_block_ngrams(block: Block) -> Columns:
        tokens = _BlockTokens(block)
        cells = np.ravel_multi_index(
            tokens.with_history(get_labels(block), len(shape) - 1), shape
        )
        return dict(
            zip(
                ("cell", "count"), np.unique(cells[tokens.training], return_counts=True)
            )
        )

    counts_df = (
        blocks.map(count_block_ngrams, "cell int, count long", joined_df)
        .groupBy("cell")
        .sum("count")
    )
    cells, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(cells, counts, np.prod(shape)).astype(float).reshape(shape)


def _cluster_frequent_words(
    blocks: Blocks, vocabulary_df: DataFrame, config: ClusteringConfig
) -> _WordLabels:
    ranked_df = vocabulary_df.filter(F.col("word") != END_HASH).orderBy(
        F.desc("count"), "word"
    )
    top_words = [word for word, _ in ranked_df.limit(config.frequent_words).collect()]
    words = np.array([END_HASH, *top_words], np.int64).view(np.uint64)
    order = np.argsort(words)
    ranks = _WordLabels(
        words[order], np.append(END, RARE + 1 + np.arange(len(top_words)))[order]
    )
    shape = (len(top_words) + RARE + 1,) * 2
    bigrams = _count_ngrams(
        blocks, lambda block: ranks.of(_get_word_hashes(block)), shape
    )
    return _WordLabels(
        ranks.words, run_exchange_clustering(bigrams, config.classes)[ranks.labels]
    )


def _read_lexicon_entries(block: Block) -> np.ndarray:
    """Return each word's count and class, reordered from hash order to the block's word order."""
    return block.answers(LEXICON_ENTRY_DTYPE)[
        np.argsort(np.argsort(_get_word_hashes(block)))
    ]


def _get_word_classes(block: Block, frequent_classes: _WordLabels) -> np.ndarray:
    """Return the current class of each word in a block. No lexicon exists before the first sweep."""
    if block.joined is None:
        return frequent_classes.of(_get_word_hashes(block))
    return _read_lexicon_entries(block)["group"]


def _count_class_trigrams(
    blocks: Blocks,
    frequent_classes: _WordLabels,
    lexicon_df: DataFrame | None,
    num_classes: int,
) -> np.ndarray:
    return _count_ngrams(
        blocks,
        lambda block: _get_word_classes(block, frequent_classes),
        (num_classes,) * 3,
        lexicon_df,
    )


def _reassign_word_classes(
    blocks: Blocks,
    frequent_classes: _WordLabels,
    lexicon_df: DataFrame | None,
    bigrams: np.ndarray,
    config: ClusteringConfig,
) -> DataFrame:
    """Build the next lexicon, with the count and best class of every word in every block.

    Context IDs cover a word's preceding classes, then its following classes. One extra sentinel ID
    marks the entries for which the block expects a response.
    """
    num_classes = config.classes
    sentinel = 2 * num_classes
    # First-order approximation of each context's contribution to the likelihood of each class.
    gains = np.log(np.vstack([bigrams, bigrams.T]) + PSEUDO_COUNT)
    gains -= np.log(bigrams.sum(0) + PSEUDO_COUNT * num_classes)
    is_excluded = (bigrams.sum(0) == 0) | (np.arange(num_classes) == END)

    def build_requests(block: Block) -> tuple[np.ndarray, pa.Array]:
        tokens = _BlockTokens(block)
        order = np.argsort(tokens.words)
        base_keys = np.argsort(order) * (sentinel + 1)
        class_ids = _get_word_classes(block, frequent_classes)[tokens.codes].astype(
            np.uint16
        )
        token_keys = base_keys[tokens.codes[tokens.training]]
        prev_classes, next_classes = (
            np.roll(class_ids, shift)[tokens.training] for shift in (1, -1)
        )
        keys = np.concatenate(
            [
                token_keys + prev_classes,
                token_keys + num_classes + next_classes,
                base_keys + sentinel,
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        words = tokens.words[order][keys // (sentinel + 1)]
        return words, pack_entries(
            CONTEXT_COUNT_DTYPE, word=words, context=keys % (sentinel + 1), count=counts
        )

    def build_responses(data: np.ndarray) -> pa.Array:
        entries = data.view(CONTEXT_COUNT_DTYPE)
        by_word = entries[np.argsort(entries["word"], kind="stable")]
        is_run_start = run_start_mask(by_word["word"])
        words = by_word["word"][is_run_start]
        word_ids = np.cumsum(is_run_start) - 1
        counts = np.zeros(len(words), np.int64)
        class_ids = frequent_classes.of(words)
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = slice(start, min(start + WORDS_PER_BATCH, len(words)))
            entry_slice = slice(*np.searchsorted(word_ids, [batch.start, batch.stop]))
            cells = (word_ids[entry_slice] - start) * (sentinel + 1) + by_word[
                "context"
            ][entry_slice]
            context_counts = np.bincount(cells, by_word["count"][entry_slice]).reshape(
                -1, sentinel + 1
            )
            counts[batch] = context_counts[:, :num_classes].sum(1)
            best_classes = np.where(
                is_excluded, -np.inf, context_counts[:, :sentinel] @ gains
            ).argmax(1)
            should_reassign = (class_ids[batch] == RARE) & (
                counts[batch] >= max(config.min_count, 1)
            )
            class_ids[batch] = np.where(should_reassign, best_classes, class_ids[batch])
        needs_response = entries["context"] == sentinel
        indices = np.searchsorted(words, entries["word"][needs_response])
        return pack_entries(
            LEXICON_ENTRY_DTYPE,
            needs_response,
            count=counts[indices],
            group=class_ids[indices],
        )

    return blocks.look_up(build_requests, build_responses, lexicon_df)
