"""Tests that every document job handles edge-case rows and empty input."""

import pytest
from pyspark.sql import functions as F

from logweir.llm import jobs
from tests.compare import collect_rows
from tests.llm.corpora import documents, make_edge_case_documents

CONFLICTING_COLUMNS = (
    "score",
    "held_out",
    "fingerprint",
    "n_tokens",
    "start",
    "length",
    "spans",
    "secrets",
    "keep",
    "n_words",
)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return input directories for an edge-case table (including a null ID and invalid UTF-8) and an empty table."""
    edge_case_dir, empty_dir = (
        tmp_path_factory.mktemp(name) for name in ("odd", "empty")
    )
    docs = make_edge_case_documents(spark, *CONFLICTING_COLUMNS)
    # The invalid UTF-8 text is synthetic test data.
    invalid_utf8_df = docs.filter("doc_id = 0").withColumns(
        {"doc_id": F.lit(8), "text": F.lit(b"a\xff b\xc3").cast("string")}
    )
    null_id_df = docs.filter("doc_id = 5").withColumn("doc_id", F.lit(None))
    docs.union(invalid_utf8_df).union(null_id_df).coalesce(1).write.parquet(
        str(edge_case_dir / "documents.parquet")
    )
    documents(spark, []).write.parquet(str(empty_dir / "documents.parquet"))
    return str(edge_case_dir), str(empty_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.encode_documents,
        jobs.group_near_duplicates,
        jobs.predict_languages,
        jobs.classify_quality,
        jobs.pack_documents,
        jobs.report_secrets,
        jobs.score_fluency,
    ],
)
def test_job_output_includes_every_document(spark, folders, job):
    edge_case_df, empty_df = (job(spark, folder) for folder in folders)
    assert {row["doc_id"] for row in collect_rows(edge_case_df)} - {None} == set(
        range(9)
    )
    assert (collect_rows(empty_df), empty_df.dtypes) == ([], edge_case_df.dtypes)
