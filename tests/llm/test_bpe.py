"""Tests that byte-pair encoding exactly matches the ``tokenizers`` reference implementation."""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import bpe, jobs
from tests.builders import make_df
from tests.compare import physical_plan, collect_rows, collect_sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
)

FILES = (jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *"'sStmd aZ1\n\t.ẹ́́İΣ漢🙂\xa0\x85\x1c\0٣가 Å",
    *(
        "'re",
        "'ll",
        "'VE",
        "  ",
        "the",
        "=" * 60,
        "ab" * 40,
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ),
]
TEXTS = st.lists(
    st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=250, deadline=None, database=None)
@given(texts=TEXTS)
def test_batch_encode_and_decode_match_reference(codecs, name, texts):
    codec, reference = codecs[name]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    packed = codec.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == expected
    assert codec.decode(packed) == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_splits_words_at_byte_pairs_absent_from_vocabulary(codecs):
    codec, reference = codecs[jobs.BYTE_TOKENIZER]
    assert not any("qj" in token for token in reference.get_vocab())
    fragments, offsets = codec.fragments(["tokens", "iraqjournal"])
    assert [len(symbols) // 2 for symbols in fragments.to_pylist()] == [6, 4, 7]
    assert offsets.tolist() == [0, 1, 3]


def test_edge_case_rows_round_trip_without_shuffle(spark, codecs):
    codec, reference = codecs[jobs.BYTE_TOKENIZER]
    decoded_df = bpe.decode(
        bpe.encode(
            make_edge_case_documents(spark, "token_ids", "n_tokens", "decoded"), codec
        ),
        codec,
    )
    texts = [text or "" for text in (*EDGE_CASE_TEXTS[:5], *EDGE_CASE_TEXTS[4:])]
    assert collect_by_doc_id(decoded_df, "decoded") == texts
    assert collect_by_doc_id(decoded_df, "n_tokens") == [
        len(reference.encode(text).ids) for text in texts
    ]
    assert "Exchange" not in physical_plan(decoded_df)
    assert collect_rows(bpe.encode(documents(spark, []), codec)) == []


def test_decode_handles_nulls_unknown_ids_and_incomplete_utf8(spark, codecs):
    codec, reference = codecs[jobs.BYTE_TOKENIZER]
    ids = [64, 99_999, reference.encode("🙂").ids[0]]
    df = make_df(
        spark, [(None,), (np.array(ids, "<u4").tobytes(),)], "token_ids binary"
    )
    assert (
        collect_sorted_values(bpe.decode(df, codec), "decoded")
        == ["", reference.decode(ids)]
        == ["", "a�"]
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER).read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        bpe.load_codec("other.json", str(tmp_path))


def test_job_token_counts_and_digests_match_reference(spark, codecs, small_dir):
    _, reference = codecs[jobs.WORD_TOKENIZER]
    expected = []
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        sorted(
            tuple(row.values())
            for row in collect_rows(jobs.encode_documents(spark, small_dir))
        )
        == expected
    )
