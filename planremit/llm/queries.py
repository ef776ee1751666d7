"""Queries that run each corpus operator on a data directory and return flat, comparable reports.

Texts, token ids and lists are reduced to digests or strings here; the operators return the full
values. Reports expressible in SQL have a SQL file of the same name next to this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from planremit.llm.decontamination import find_contamination
from planremit.llm.frames import read_table
from planremit.llm.language import fit_classifier, identify_languages
from planremit.llm.licenses import scan_licenses
from planremit.llm.lines import drop_repeated_lines
from planremit.llm.near_duplicates import near_duplicate_components
from planremit.llm.neighbours import find_nearest_neighbours
from planremit.llm.packing import tokenize_and_split, pack_pieces, shard_count
from planremit.llm.passages import remove_repeated_passages
from planremit.llm.scoring import score_documents
from planremit.llm.secret_scan import SECRET_PATTERNS, scan_secrets

HELD_OUT_FOLD = 2
LANGUAGE_FOLDS = 4
SCORING_FOLDS = 7
QUERY_ID_INTERVAL = 50


def held_out(num_folds: int) -> Column:
    """Flag documents in the fold held out from training. Rows with a null id are not held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def _format_struct_array(records: Column | str, *fields: str) -> Column:
    """Format a struct array as a string, with colons between fields and commas between structs."""
    formatted = transform(
        records, lambda record: concat_ws(":", *(record[field] for field in fields))
    )
    return array_join(formatted, ",")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    documents = read_table(spark, data_dir, "documents")
    pieces = (
        tokenize_and_split(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces, shard_count(documents))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passages duplicated from earlier documents and a digest of each remaining text.

    `shares_passage` is true for both documents in a match, including the one that keeps the text.
    """
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        size("passages").cast("long").alias("n_passages"),
        (col("n_removed") > 0).alias("has_repeat"),
        sort_array(array_distinct("passages.source_id")).alias("source_ids"),
        _format_struct_array("passages", "start", "end", "source_id").alias("spans"),
        sha2("text", 256).alias("kept_sha256"),
        "shares_passage",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and a digest of the matching items."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier fitted on the training folds."""
    documents = read_table(spark, data_dir, "documents")
    classifier = fit_classifier(documents.filter(~held_out(LANGUAGE_FOLDS)))
    predictions = identify_languages(documents, classifier)
    return predictions.select("doc_id", held_out(LANGUAGE_FOLDS), "lang_pred", "score")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log-likelihood under a model fitted on the training folds."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_documents(documents, training=~held_out(SCORING_FOLDS))
    return scores.select("doc_id", held_out(SCORING_FOLDS), *scores.columns[1:])


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count of lines duplicated from earlier documents and a digest of the rest."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    fields = ("kind", "start", "end")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_struct_array(filter_spans(*kinds), *fields), 256).alias(
            "base_sha256"
        ),
        _format_struct_array("spans", *fields).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the near-duplicate cluster of each document."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and their spans."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        _format_struct_array("matches", "license", "start", "end").alias("spans"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of embeddings whose id is divisible by QUERY_ID_INTERVAL."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_ID_INTERVAL == 0), embeddings
    )
