"""Small test corpora. All texts and languages are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "bra sko fjel lund vik stad gar dal hol mø".split(),
    "south": "ta mi co lla ri na pe su ción bo".split(),
    "east": "ка ли мо ту ва ре ни ск пр ой".split(),
}


def generate_text(seed: int, n_words: int = 120, language: str = "north") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    while words:
        size = rng.randint(4, 11)
        sentences.append(
            " ".join(words[:size]).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        del words[:size]
    return "".join(sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !?",
    "x",
    "a\0b 🙂 漢字 İΣ é",
    generate_text(0, 90_000),
    "z" * 70_000,
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], langs: Sequence[str | None] = ()
) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    labels = [*langs, *[None] * len(texts)]
    rows = [
        (i, text, labels[i], None, None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_documents(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Build documents from ``EDGE_CASE_TEXTS``, duplicating document 4 and adding the given extra columns."""
    docs = documents(spark, EDGE_CASE_TEXTS)
    return docs.union(docs.filter("doc_id = 4")).select(
        "*", *(F.lit("extra").alias(name) for name in extra_columns)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    rows = collect_rows(df.select(F.col("doc_id").alias("id"), column))
    return [row[column] for row in sorted(rows, key=lambda row: row["id"])]
