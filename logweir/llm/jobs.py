"""Predefined jobs over the corpus tables in a directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import (
    bpe,
    language,
    masked_lm,
    neighbours,
    packing,
    quality,
    secret_scan,
    simhash,
)
from logweir.llm.corpus import read_corpus_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for verifying another tokenizer run."""
    codec = bpe.load_codec(WORD_TOKENIZER)
    return bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and group documents linked by Hamming distance <= 3."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% of the corpus and flagging the rest as ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir)
    model = language.fit_languages(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag from a model trained only on heuristic labels."""
    docs = read_corpus_table(spark, data_dir)
    return quality.score_quality(docs, quality.fit_quality(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and token ID checksum."""
    codec = bpe.load_codec(BYTE_TOKENIZER)
    chunks = packing.pack_by_retrieval(
        read_corpus_table(spark, data_dir), codec, END_OF_DOCUMENT, window=2048
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_id",
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose ID is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.search(
        neighbours.build_index(vectors, k=10),
        vectors.filter(F.col("vec_id") % 100 == 0),
        k=10,
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on all documents."""
    docs = read_corpus_table(spark, data_dir)
    scored = masked_lm.score_pseudo_likelihood(docs, masked_lm.fit_masked_model(docs))
    return scored.select(
        "doc_id", "n_words", "pseudo_log_likelihood", "pseudo_perplexity"
    )
