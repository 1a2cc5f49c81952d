"""Byte-pair encoding (BPE) with forced-boundary splitting, and decoding.

A merge cannot span a byte pair that does not occur in any vocabulary token. Texts are split at
these positions and at pre-token boundaries. The resulting fragments are independent, so each
distinct fragment is encoded once per batch and the ids are concatenated per text. The output
matches the tokenizers library exactly.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers,
which is the format that training data loaders memory-map.
"""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import lengths_to_offsets, concat_ranges
from logweir.llm.merges import Merges
from logweir.llm.pretokens import Pretokenizer
from logweir.llm.tasks import share, with_computed_columns

ID_TYPE = np.dtype("<u4")
# Larger batches benefit more from fragment deduplication.
BATCH_BYTES = 1 << 21

_UNSUPPORTED_MODEL_SETTINGS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCodec:
    """A byte-level BPE codec holding the vocabulary and merges of a ``tokenizer.json`` (a few megabytes)."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(model.get(name) for name in _UNSUPPORTED_MODEL_SETTINGS)
            or any(
                token[name]
                for token in added_tokens
                for name in _UNSUPPORTED_TOKEN_SETTINGS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        alphabet = _build_byte_alphabet()
        to_bytes = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        token_bytes = {
            token: token.translate(to_bytes).encode("latin-1") for token in vocab
        }

        self._pretokenizer = Pretokenizer.from_config(config)
        self._merges = Merges(
            np.array(
                [[vocab[token] for token in (*rule, "".join(rule))] for rule in rules]
            )
        )
        self._symbol_ids = np.array(
            [vocab[char + suffix] for suffix in ("", word_suffix) for char in alphabet]
        )
        self._is_forced_cut = _build_split_table(
            [token.removesuffix(word_suffix.encode()) for token in token_bytes.values()]
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Without a decoder, the tokenizers library joins the raw vocabulary tokens with spaces.
        self._separator = b"" if decoder else b" "
        id_to_bytes = {
            token_id: token_bytes[token] if decoder else token.encode()
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._decoded = pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))], pa.binary()
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids. Special tokens in the text map to their own ids."""
        splits = [self._special.split(text) for text in texts]
        encoded = iter(
            self._encode_ordinary([part for parts in splits for part in parts[::2]])
        )
        special = {
            token: np.array(token_id, ID_TYPE).tobytes()
            for token, token_id in self._special_ids.items()
        }
        return [
            b"".join(
                special[part] if i % 2 else next(encoded)
                for i, part in enumerate(parts)
            )
            for parts in splits
        ]

    def decode(self, packed: list[bytes]) -> list[str]:
        """Decode packed token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = [
            np.frombuffer(buffer, ID_TYPE, len(buffer) // ID_TYPE.itemsize)
            for buffer in packed
        ]
        ids = [sequence[sequence < len(self._decoded)] for sequence in ids]
        tokens = self._decoded.take(np.concatenate([np.empty(0, ID_TYPE), *ids]))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(list(map(len, ids))), tokens),
            self._separator,
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def fragments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independent fragments, and return them with each text's fragment offsets.

        A fragment is a sequence of 16-bit symbols: byte values, plus 256 for the last byte of a pre-token.
        """
        data, starts, offsets = self._pretokenizer.split(texts)
        symbols = data.astype(np.uint16)
        is_split = np.append(
            starts | self._is_forced_cut.take(np.roll(symbols, 1) << 8 | symbols), True
        )
        symbols |= np.roll(starts, -1).astype(np.uint16) << 8
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits * symbols.itemsize), pa.py_buffer(symbols)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ), np.searchsorted(splits, offsets)

    def _encode_ordinary(self, texts: list[str]) -> list[bytes]:
        fragments, text_offsets = self.fragments(texts)
        if not len(fragments):
            return [b""] * len(texts)
        dict_array = fragments.dictionary_encode()
        symbol_offsets = lengths_to_offsets(
            pc.binary_length(dict_array.dictionary).to_numpy() // 2
        )
        symbols = np.frombuffer(
            dict_array.dictionary.buffers()[2], np.uint16, symbol_offsets[-1]
        )
        ids, id_offsets = self._merges.apply(self._symbol_ids[symbols], symbol_offsets)
        dict_indices = dict_array.indices.to_numpy()
        lengths = np.diff(id_offsets)[dict_indices]
        ids = ids.astype(ID_TYPE)[concat_ranges(id_offsets[dict_indices], lengths)]
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(lengths_to_offsets(lengths)[text_offsets])
        ]


def load_codec(name: str, directory: str | None = None) -> BytePairCodec:
    """Load tokenizer file ``name`` from a directory on the driver, defaulting to ``TOKENIZER_DIR``."""
    return BytePairCodec(Path(directory or os.environ["TOKENIZER_DIR"], name))


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize ``text`` and add packed ``token_ids`` and ``n_tokens``, without a shuffle.

    No tokens are inserted, and there is no truncation or padding. Null and empty texts yield no ids.
    All rows are kept, including duplicates, and existing output columns are overwritten.
    """
    shared_codec = share(docs.sparkSession, codec)

    def encode_batch(texts: list[str]) -> tuple:
        packed = shared_codec.value.encode(texts)
        return packed, [len(ids) // ID_TYPE.itemsize for ids in packed]

    return with_computed_columns(
        docs, encode_batch, "token_ids binary, n_tokens bigint", slice_bytes=BATCH_BYTES
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``decoded``, the text of ``token_ids`` including special tokens. Null decodes as empty."""
    shared_codec = share(df.sparkSession, codec)
    ids = F.coalesce("token_ids", F.lit(b""))
    return with_computed_columns(
        df, lambda packed: [shared_codec.value.decode(packed)], "decoded string", ids
    )


def _build_byte_alphabet() -> str:
    """Build the byte-to-Unicode alphabet: visible bytes map to themselves, the rest to U+0100 onwards."""
    extra_codes = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(extra_codes))
        for byte in range(256)
    )


def _build_split_table(tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table, indexed by 16-bit byte pair, that is true for pairs not found in any token."""
    is_split = np.ones(1 << 16, bool)
    is_split[
        [left << 8 | right for token in tokens for left, right in pairwise(token)]
    ] = False
    return is_split
