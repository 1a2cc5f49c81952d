"""Heuristic labelling functions for text quality, and word features for training a scorer on their labels.

Words are split on whitespace, so scripts written without spaces receive few votes.
"""

import unicodedata
from typing import NamedTuple

import numpy as np

from logweir.llm.arrays import (
    SparseRows,
    WordSpans,
    to_code_points,
    count_features,
    mixed,
    get_segment_ids,
    lag_within_segments,
    reduce_segments,
    translate,
    find_word_spans,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
FEATURE_BITS = 18

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_PUNCTUATION = 8
_SYMBOL = 16
_KIND_BITS = 5
# Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
_MARKUP = "#%&*/@\\_{}"


class LabellingFunction(NamedTuple):
    """A heuristic that votes based on the fraction of a text's words with a trait, abstaining outside both ranges."""

    trait: str
    good: tuple[float, float] | None = None
    bad: tuple[float, float] | None = None


LABELLING_FUNCTIONS = (
    LabellingFunction("plain", good=(0.8, 1), bad=(0, 0.55)),
    LabellingFunction("flowing", good=(0.3, 1)),
    LabellingFunction("opens_sentence", good=(0.04, 0.5)),
    LabellingFunction("fresh_phrase", bad=(0, 0.4)),
    LabellingFunction("fresh_word", bad=(0, 0.1)),
    LabellingFunction("stuttered", bad=(0.3, 1)),
    LabellingFunction("has_symbol", bad=(0.3, 1)),
    LabellingFunction("letterless", bad=(0.35, 1)),
    LabellingFunction("shouted", bad=(0.5, 1)),
    LabellingFunction("piled_marks", bad=(0.3, 1)),
)


def apply_labelling_functions(texts: list[str]) -> np.ndarray:
    """Return a vote matrix of texts by labelling functions. All functions abstain on texts with no words."""
    words, _, traits = _extract_word_features(texts)
    n_words = np.diff(words.bounds)
    votes = np.full((len(texts), len(LABELLING_FUNCTIONS)), ABSTAIN, np.int8)
    for column, labeller in enumerate(LABELLING_FUNCTIONS):
        fraction = reduce_segments(
            np.add, traits[labeller.trait], words.bounds, np.int32
        ) / n_words.clip(1)
        for vote, limits in ((GOOD, labeller.good), (BAD, labeller.bad)):
            if limits:
                votes[
                    (n_words > 0) & (limits[0] <= fraction) & (fraction <= limits[1]),
                    column,
                ] = vote
    return votes


def extract_hashed_features(texts: list[str]) -> SparseRows:
    """Return L2-normalized vectors of square-root-scaled counts of words, word shapes and shape bigrams."""
    words, shapes, traits = _extract_word_features(texts)
    shapes = mixed(
        (shapes.astype(np.uint64) << 1 | traits["stuttered"]) << 1
        | traits["fresh_phrase"]
    )
    shape_bigrams = mixed(shapes + 3 * lag_within_segments(shapes, words.bounds))
    features = [
        hashes >> (64 - FEATURE_BITS)
        for hashes in (words.hashes, shapes, shape_bigrams)
    ]
    counts = count_features(features, words.bounds, FEATURE_BITS)
    return counts._replace(values=np.sqrt(counts.values)).normalized()


def _extract_word_features(
    texts: list[str],
) -> tuple[WordSpans, np.ndarray, dict[str, np.ndarray]]:
    """Return word spans, word shapes (the character classes each contains, starts and ends with) and traits."""
    code_points, bounds = to_code_points(texts)
    char_classes = translate(
        code_points, lambda chars: map(_classify_character, chars), np.uint8
    )
    words = find_word_spans(code_points, bounds, char_classes != _SPACE)
    class_mask = np.bitwise_or.reduceat(char_classes, words.starts)
    first = char_classes[words.starts]
    last = char_classes[words.ends - 1]
    second_last = char_classes[words.ends - 2]
    shapes = class_mask.astype(np.uint32)
    for char_class in (first, second_last, last):
        shapes = shapes << _KIND_BITS | char_class

    def lag(values: np.ndarray) -> np.ndarray:
        return lag_within_segments(values, words.bounds)

    letter_mask = class_mask & (_LOWER | _UPPER)
    repeats_previous = words.hashes == lag(words.hashes)
    ends_in_punct_run = (last >= _PUNCTUATION) & (second_last >= _PUNCTUATION)
    is_plain = (
        (class_mask & _LOWER != 0)
        & (class_mask < _SYMBOL)
        & ~ends_in_punct_run
        & ~repeats_previous
    )
    trigram_hashes = words.hashes + 3 * lag(words.hashes + 3 * lag(words.hashes))
    traits = {
        "plain": is_plain,
        "flowing": (class_mask == _LOWER)
        & (lag(class_mask) == _LOWER)
        & ~repeats_previous,
        "opens_sentence": is_plain
        & (first == _UPPER)
        & lag(is_plain & (last == _PUNCTUATION)),
        "fresh_phrase": _is_first_occurrence(trigram_hashes, words.bounds),
        "fresh_word": _is_first_occurrence(words.hashes, words.bounds),
        "stuttered": repeats_previous,
        "has_symbol": class_mask >= _SYMBOL,
        "letterless": letter_mask == 0,
        "shouted": letter_mask == _UPPER,
        "piled_marks": ends_in_punct_run,
    }
    return words, shapes, traits


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if character.isspace():
        return _SPACE
    if category in "LM":
        return _UPPER if character.isupper() else _LOWER
    if category == "N":
        return _DIGIT
    return _PUNCTUATION if category == "P" and character not in _MARKUP else _SYMBOL


def _is_first_occurrence(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    # Pack the position into the low bits so a plain sort puts each value's first occurrence before its duplicates.
    position_bits = len(hashes).bit_length()
    keys = (
        mixed(hashes + get_segment_ids(bounds).astype(np.uint64))
        >> position_bits
        << position_bits
    )
    keys = np.sort(keys | np.arange(len(hashes), dtype=np.uint64))
    duplicates = keys[1:][(keys[1:] ^ keys[:-1]) >> position_bits == 0]
    is_first = np.ones(len(hashes), bool)
    is_first[duplicates & ((1 << position_bits) - 1)] = False
    return is_first
