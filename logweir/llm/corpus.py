"""Helpers for training corpus tables, stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning across all cores if it has only a few small files.

    A small file usually has a single row group, which is read by one task regardless of input splits.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    n_row_groups = max(
        len(df.inputFiles()), get_scan_size_bytes(df) // _ROW_GROUP_BYTES
    )
    return df.repartition(n_cores) if 2 * n_row_groups <= n_cores else df


def get_scan_size_bytes(df: DataFrame) -> int:
    """Return the total input file size of a plain scan, from Spark's plan statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts first.

    The ids are checked first, so that texts are shuffled only if there are duplicates.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    return (
        docs.select(F.struct("*").alias("row"), rank.alias("rank"))
        .filter("rank = 1")
        .select("row.*")
    )
