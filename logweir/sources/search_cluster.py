"""Export documents to a search cluster, through bulk requests or as files that it can load.

Documents are rows of ``index_name``, ``document_id`` and ``document``.
"""

from functools import partial
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logweir.sources import bulk
from logweir.sources.files import FileSystem
from logweir.sources.store import repartition_by_index

# Serialize the module with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(bulk)


def export_bulk(
    documents: DataFrame, client: bulk.BulkClient, max_actions: int = bulk.MAX_ACTIONS
) -> DataFrame:
    """Return one report row per bulk request. Documents are sent lazily, when the result is evaluated."""
    action = F.to_json(F.struct(_document_metadata().alias("index")))
    actions = documents.select(F.concat(action, F.lit("\n"), "document", F.lit("\n")))
    return actions.mapInArrow(
        partial(client.send_all, max_actions=max_actions),
        from_arrow_schema(bulk.REPORT_SCHEMA),
    )


def get_rejected_documents(reports: DataFrame) -> DataFrame:
    """Extract the rejected documents from ``export_bulk`` reports, with the cluster's ``error``."""
    metadata, document = (
        F.split("action", "\n")[line_index] for line_index in range(2)
    )
    return reports.select(F.inline("refused")).select(
        F.get_json_object(metadata, "$.index._index").alias("index_name"),
        F.get_json_object(metadata, "$.index._id").alias("document_id"),
        document.alias("document"),
        "error",
        F.lit("refused_document").alias("reason"),
    )


def open_folder_cluster(spark: SparkSession, folder: str) -> bulk.FolderCluster:
    """Open a file-backed fake search cluster in ``folder``, resolving the path as Spark does."""
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    return bulk.FolderCluster(fs.qualified(folder))


def read_accepted(spark: SparkSession, cluster: bulk.FolderCluster) -> DataFrame:
    """Read a fake cluster's documents with ``request_id``, deduplicated by index and id as in a real cluster."""
    schema = "_index string, _id string, _source string, request_id string"
    return (
        spark.read.schema(schema)
        .json(unquote(cluster.folder))
        .groupBy("_index", "_id")
        .agg(F.max(F.struct("request_id", "_source")).alias("kept"))
        .select("_index", "_id", "kept._source", "kept.request_id")
        .toDF("index_name", "document_id", "document", "request_id")
    )


def write_document_files(documents: DataFrame, folder: str) -> None:
    """Write ``_index``, ``_id`` and ``_source`` as JSON Lines to a new folder, partitioned by index."""
    json_prefix = F.regexp_replace(
        F.to_json(_document_metadata()), r"\}\z", ',"_source":'
    )
    hits = documents.select("index_name", F.concat(json_prefix, "document", F.lit("}")))
    repartition_by_index(hits).write.partitionBy("index_name").text(folder)


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents written by ``write_document_files``."""
    hits = spark.read.option("recursiveFileLookup", "true").text(folder)
    fields = F.json_tuple("value", "_index", "_id", "_source")
    return hits.select(fields.alias("index_name", "document_id", "document"))


def _document_metadata() -> Column:
    return F.struct(
        F.col("index_name").alias("_index"),
        F.col("document_id").cast("string").alias("_id"),
    )
