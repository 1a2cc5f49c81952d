"""Text normalization and pre-tokenization as configured in a ``tokenizer.json`` file.

Both supported patterns split at boundaries between letters, numbers, whitespace and other characters,
and split off English contractions. They can therefore be vectorized over a batch by comparing
character classes.
"""

import re
from dataclasses import dataclass

import numpy as np
from tokenizers import Regex, normalizers

from logweir.llm.arrays import to_code_points, translate

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pipeline steps for the two supported tokenizer types, with the settings that affect token ids.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_NUMBER, _SPACE, _GAP = b"0 \0"
# Characters below U+0300 are already in NFC form and lowercase identically in all Unicode versions.
_NON_LATIN_PATTERN = re.compile("[^\0-˿]")
_NON_LATIN_WITH_BASE_PATTERN = re.compile("([\0-˿]?[^\0-˿]+)")


@dataclass(frozen=True)
class Pretokenizer:
    """Splits text, either keeping whitespace (a space prefixes the next token) or dropping it and lowercasing."""

    keeps_spaces: bool

    @classmethod
    def from_config(cls, config: dict) -> "Pretokenizer":
        """Build a pre-tokenizer from a parsed tokenizer file. Raise ValueError if it is unsupported."""
        steps = _get_stage_steps(
            config["normalizer"], "normalizers"
        ) + _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        for supported in (_BYTE_LEVEL_STEPS, _WORD_STEPS):
            if len(steps) == len(supported) and all(
                expected.items() <= step.items()
                for expected, step in zip(supported, steps)
            ):
                return cls(keeps_spaces=supported is _BYTE_LEVEL_STEPS)
        raise ValueError("the tokenizer's normalizer or pre-tokenizer is not supported")

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the UTF-8 bytes of all pre-tokens, a mask of pre-token starts, and the offsets of the texts."""
        texts = texts if self.keeps_spaces else list(map(_normalize_text, texts))
        code_points, offsets = to_code_points(texts)
        classes = translate(code_points, _classify_characters, np.uint8)
        classes[offsets[1:] - 1] = _GAP
        is_start = classes != np.roll(classes, 1)
        if self.keeps_spaces:
            keep_mask = classes != _GAP
            is_last_space = (classes == _SPACE) & np.roll(
                keep_mask & (classes != _SPACE), -1
            )
            is_start = (is_start | is_last_space) & ~np.roll(
                is_last_space & (code_points == ord(" ")), 1
            )
        else:
            keep_mask = (classes != _GAP) & (classes != _SPACE)
            is_start |= classes == _NUMBER
        _join_contractions(code_points, is_start)
        return _to_bytes(code_points, is_start, keep_mask, offsets)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _normalize_text(text: str) -> str:
    if text.isascii() or not _NON_LATIN_PATTERN.search(text):
        return text.lower()
    normalize = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str
    parts = _NON_LATIN_WITH_BASE_PATTERN.split(text)
    return "".join(
        normalize(part) if i % 2 else part.lower() for i, part in enumerate(parts)
    )


def _classify_characters(characters: str) -> bytes:
    """Map each character to a one-byte class marker, using the tokenizers library's Unicode tables."""
    class_markers = {r"\p{L}": "a", r"\p{N}": "0", r"\s": " ", "[^a0 ]": "."}
    steps = [
        normalizers.Replace(Regex(pattern), marker)
        for pattern, marker in class_markers.items()
    ]
    return normalizers.Sequence(steps).normalize_str(characters).encode()


def _join_contractions(code_points: np.ndarray, is_start: np.ndarray) -> None:
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def _to_bytes(
    code_points: np.ndarray,
    is_start: np.ndarray,
    keep_mask: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the retained characters as UTF-8 and convert the start mask and offsets to byte positions."""
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    data = np.frombuffer(
        str(code_points[keep_mask].data, "utf-32-le").encode(), np.uint8
    )
    is_lead_byte = data & 0xC0 != 0x80
    is_start_byte = np.zeros(len(data), bool)
    is_start_byte[is_lead_byte] = is_start[keep_mask]
    continuation_indices = np.flatnonzero(~is_lead_byte)
    characters_before = continuation_indices - np.arange(len(continuation_indices))
    return (
        data,
        is_start_byte,
        offsets + np.searchsorted(characters_before, offsets, "right"),
    )
