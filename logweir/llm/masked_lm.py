"""Masked pseudo-likelihood scoring (Salazar et al., 2020) with a model trained on the corpus.

Each word is masked in turn and predicted from the two words on either side; a text's score is the
sum of these log-probabilities. Words are split on whitespace without normalization. The most frequent
get dedicated tokens. The rest are hashed into shared tokens, and each word's probability is scaled by
its fraction of the token's count so that gibberish does not score as a likely unknown word. Only words
with the same *shape* share a token, so the network sees capitalization and sentence endings even for
the rarest words. Per-word counts are stored in a table that is joined to the rare words during scoring.

Training is data-parallel. In each phase, every task trains a replica of the network on its
partition, and the parameters are averaged. The phases of an epoch together cover all documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    to_code_points,
    get_segment_ids,
    reduce_segments,
    translate,
    find_word_spans,
)
from logweir.llm.corpus import sanitize_text
from logweir.llm.tasks import share, sum_partition_vectors, with_computed_columns
from logweir.llm.window_network import (
    N_PARAMETERS,
    N_TOKENS,
    PAD_TOKEN,
    CONTEXT_RADIUS,
    WindowNetwork,
)
from logweir.llm.word_counts import count_words
from logweir.workspace import materialize_as_table

# The probability mass of unseen words is divided by the number of distinct seen words plus this constant.
_UNSEEN_WORDS = 1 << 21
# Fixed-point unit for summing logarithms, which makes the sum independent of order.
_LOG_UNIT = 2.0**-24
_SHARED_TOKENS = 256
_OTHER, _CAPITAL, _STOP, _SPACE = 0, 1, 2, 4
_N_SHAPES = 4
# Sentence-ending punctuation.
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
# Relative share of the corpus per phase. Early phases are small because replicas that diverge average poorly.
_PHASE_SHARES = (1, 3, 12)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the words with dedicated tokens, plus the token metadata that tasks need.

    ``tokens`` lists the tokens for ``own_words`` followed by the shared tokens. ``log_shares`` is aligned
    with it: 0 for a dedicated token, or the log of ``unseen_count`` over the count of a shared token.
    """

    own_words: np.ndarray
    tokens: np.ndarray
    log_shares: np.ndarray
    unseen_count: float

    def places(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index into ``tokens`` and ``log_shares``."""
        n_dedicated = len(self.own_words)
        indices = pc.index_in(words, pa.array(self.own_words)).fill_null(-1).to_numpy()
        return np.where(
            indices >= 0, indices, n_dedicated + words % (N_TOKENS - n_dedicated)
        )


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary, the network that predicts its tokens, and a table with the ``count`` of each ``word``."""

    vocabulary: Vocabulary
    parameters: np.ndarray
    counts: DataFrame


def fit_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    mask_rate: float = 0.15,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Count the words in ``text``, then train on all documents, masking a ``mask_rate`` fraction of the words.

    As in any data-parallel training, the weights depend on how the rows are partitioned. A corpus
    with no words yields a model that assigns equal probability to all words.
    """
    counts = count_words(docs, lambda texts: _hash_words(texts)[0])
    vocabulary, frequencies, shapes = _build_vocabulary(counts)
    broadcast_vocab = share(docs.sparkSession, vocabulary)
    parameters = WindowNetwork.untrained(frequencies, shapes, seed).parameters
    phase_bounds = np.cumsum([0, *_PHASE_SHARES]).tolist()
    for epoch in range(epochs):
        bucket = F.pmod(
            F.xxhash64(sanitize_text(), F.lit(seed + epoch)), F.lit(phase_bounds[-1])
        )
        for start, end in zip(phase_bounds, phase_bounds[1:]):
            texts = docs.filter(bucket.between(start, end - 1))
            parameters = _train_phase(
                texts,
                broadcast_vocab,
                parameters,
                mask_rate,
                learning_rate,
                (seed, epoch, start),
            )
    return MaskedModel(vocabulary, parameters, counts)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_words``, ``pseudo_log_likelihood`` (in nats) and ``pseudo_perplexity``, computed over the full ``text``.

    Perplexity is per word and is lower for texts that resemble the corpus. Null, empty and blank
    texts have no words, a log-likelihood of 0 and a null perplexity. Identical texts get the same score
    up to rounding. All rows are preserved, including duplicates, and existing output columns are overwritten.
    """
    broadcast_model = share(docs.sparkSession, (model.vocabulary, model.parameters))

    def score_batch(texts: list[str]) -> tuple:
        vocabulary, parameters = broadcast_model.value
        words, bounds = _hash_words(texts)
        vocab_indices = vocabulary.places(words)
        tokens = vocabulary.tokens[vocab_indices]
        windows = build_context_windows(tokens, bounds, np.arange(len(tokens)))
        log_probs = (
            WindowNetwork(parameters).log_probabilities(windows, tokens)
            + vocabulary.log_shares[vocab_indices]
        )
        rare_indices = np.flatnonzero(vocab_indices >= len(vocabulary.own_words))
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, bounds).astype(np.int32), words[rare_indices]
        )
        return np.diff(bounds), reduce_segments(np.add, log_probs, bounds), rare_words

    # Score words that share a token as unseen first, then adjust using their actual counts.
    rows = docs.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
    rows = with_computed_columns(
        rows,
        score_batch,
        "n_words bigint, if_unseen double, rare_words array<bigint>",
        F.col("text"),
    )
    rows = materialize_as_table(
        rows.drop("text").withColumn("row_id", F.monotonically_increasing_id())
    )
    gain = F.rint(
        F.log(F.col("count") / model.vocabulary.unseen_count) / _LOG_UNIT
    ).cast("bigint")
    gains = (
        rows.select("row_id", F.explode("rare_words").alias("word"))
        .join(model.counts.select("word", gain.alias("gain")), "word")
        .groupBy("row_id")
        .agg((F.sum("gain") * _LOG_UNIT).alias("gain"))
    )
    score_columns = {
        "n_words": F.col("n_words"),
        "pseudo_log_likelihood": F.col("if_unseen") + F.zeroifnull("gain"),
    }
    columns = {name: F.col("row")[name] for name in docs.columns} | score_columns
    scores = rows.join(gains, "row_id", "left").select(
        *(value.alias(name) for name, value in columns.items())
    )
    return scores.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("pseudo_log_likelihood", "n_words"))
    )


def build_context_windows(
    tokens: np.ndarray, bounds: np.ndarray, masked_positions: np.ndarray
) -> np.ndarray:
    """Return the context tokens on both sides of each masked position, padded at text boundaries."""
    padded_positions = np.arange(len(tokens)) + CONTEXT_RADIUS * (
        get_segment_ids(bounds) + 1
    )
    padded = np.full(len(tokens) + CONTEXT_RADIUS * len(bounds), PAD_TOKEN)
    padded[padded_positions] = tokens
    centres = padded_positions[masked_positions]
    return np.column_stack(
        [
            padded[centres + offset]
            for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
            if offset
        ]
    )


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, with the word shape in the low bits, and the text boundary offsets."""
    code_points, bounds = to_code_points(texts)
    char_classes = translate(
        code_points, lambda chars: map(_classify_character, chars), np.uint8
    )
    words = find_word_spans(code_points, bounds, char_classes != _SPACE)
    # All caps and repeated punctuation get no shape flag, or the network would learn them as just another style.
    is_capitalized = (char_classes[words.starts] == _CAPITAL) & (
        char_classes[words.starts + 1] != _CAPITAL
    )
    ends_sentence = (char_classes[words.ends - 1] == _STOP) & (
        char_classes[words.ends - 2] == _OTHER
    )
    shapes = is_capitalized * _CAPITAL + ends_sentence * _STOP
    return words.hashes.view(np.int64) & -_N_SHAPES | shapes, words.bounds


def _classify_character(character: str) -> int:
    return (
        _SPACE * character.isspace()
        + _CAPITAL * character.isupper()
        + _STOP * (character in _SENTENCE_TERMINATORS)
    )


def _build_vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Return the vocabulary and each token's frequency and shape. Token IDs are ordered by shape, then frequency.

    Unseen words get the same total weight as words seen exactly once (the Good-Turing estimate).
    """
    most_common = (
        counts.orderBy(F.desc("count"), "word")
        .limit(N_TOKENS - _SHARED_TOKENS)
        .collect()
    )
    # Keep the number of shared tokens a multiple of the number of shapes so each hash bucket holds a single shape.
    n_dedicated = len(most_common) // _N_SHAPES * _N_SHAPES
    n_shared = N_TOKENS - n_dedicated
    top_words, top_counts = (
        np.array(sorted(most_common[:n_dedicated]), np.int64).reshape(-1, 2).T.copy()
    )
    totals = np.zeros((n_shared, 3))
    by_bucket = counts.groupBy(F.pmod("word", F.lit(n_shared)))
    for bucket, *sums in by_bucket.agg(
        F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)
    ).collect():
        totals[bucket] = sums
    _, n_seen, n_seen_once = totals.sum(axis=0).tolist()
    unseen_weight = max(n_seen_once, 1)
    unseen_count = unseen_weight / (n_seen + _UNSEEN_WORDS)
    shared_counts = (
        totals[:, 0]
        - np.bincount(top_words % n_shared, top_counts, n_shared)
        + unseen_weight / n_shared
    )
    frequencies = np.append(top_counts, shared_counts)
    shapes = np.append(top_words, np.arange(n_shared)) % _N_SHAPES
    order = np.lexsort((-frequencies, shapes))
    log_shares = np.append(np.zeros(n_dedicated), np.log(unseen_count / shared_counts))
    return (
        Vocabulary(top_words, order.argsort(), log_shares, unseen_count),
        frequencies[order],
        shapes[order],
    )


def _train_phase(
    docs: DataFrame,
    vocabulary: Broadcast,
    parameters: np.ndarray,
    mask_rate: float,
    learning_rate: float,
    seed: tuple,
) -> np.ndarray:
    """Train one replica per task and return the average of their parameters, weighted by example count."""

    def iter_examples(
        batches: Iterator[list[str]],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(seed)
        for texts in batches:
            words, bounds = _hash_words(texts)
            tokens = vocabulary.value.tokens[vocabulary.value.places(words)]
            masked_positions = rng.permutation(
                np.flatnonzero(rng.random(len(tokens)) < mask_rate)
            )
            yield build_context_windows(tokens, bounds, masked_positions), tokens[
                masked_positions
            ]

    def train_partition(batches: Iterator[list[str]]) -> np.ndarray:
        network = WindowNetwork(parameters)
        n_examples = network.train(iter_examples(batches), learning_rate)
        return np.append(network.parameters.astype(np.float64), 1) * n_examples

    total = sum_partition_vectors(docs, train_partition, N_PARAMETERS + 1)
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else parameters
