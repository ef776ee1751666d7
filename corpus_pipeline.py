"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four return exactly the
`documents` columns. See each operator for how it handles null text, null ids and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from planremit.llm.decontamination import drop_contaminated
from planremit.llm.frames import read_table, materialize_and_clean_shuffle
from planremit.llm.language import fit_classifier, filter_by_language
from planremit.llm.lines import drop_repeated_lines
from planremit.llm.near_duplicates import drop_near_duplicates
from planremit.llm.packing import tokenize_and_split, pack_pieces, shard_count

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to a language labelled in the corpus."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_by_language(docs, fit_classifier(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and drop documents that become blank."""
    deduped_df = drop_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    deduped_df = deduped_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Documents with no words are not clustered."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the `benchmark` table in `sf_dir`."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document piece with its token ids and its position in a packed sequence."""
    return pack_pieces(tokenize_and_split(docs), shard_count(docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs
