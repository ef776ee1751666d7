"""Test the reports on sample tables against their reference SQL or the ground truth."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from planremit.catalog import result_sql
from planremit.llm import queries
from tests.llm.corpus import sort_rows
from tests.support import sample_dir


def read_sample_table(name: str) -> pa.Table:
    return pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet")


def is_held_out(doc_id: int, folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == 2


@pytest.mark.parametrize(
    "report",
    [queries.benchmark_overlap, queries.near_duplicate_groups, queries.repeated_lines],
)
def test_report_matches_reference_sql(spark, report):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, read_sample_table(name))
        expected = connection.sql(result_sql(report))
        dtypes = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        result = report(spark, sample_dir("sf0.01"))
        assert result.dtypes == list(zip(expected.columns, dtypes))
        assert sort_rows(result.collect()) == sort_rows(expected.fetchall())


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path):
    documents = read_sample_table("documents")
    labels = dict(zip(documents["doc_id"].to_pylist(), documents["lang"].to_pylist()))
    masked_labels = [
        "xx" if is_held_out(doc_id, 4) else lang for doc_id, lang in labels.items()
    ]
    relabelled = documents.drop_columns("lang").append_column(
        "lang", pa.array(masked_labels)
    )
    pq.write_table(relabelled, tmp_path / "documents.parquet")
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: is_held_out(n, 4) for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    rows = queries.model_scores(spark, sample_dir("sf0.01")).toPandas()
    assert list(rows.held_out) == [is_held_out(doc_id, 7) for doc_id in rows.doc_id]
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    held_out_totals = rows[rows.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.1


def test_nearest_neighbour_recall_for_every_fiftieth_vector(spark):
    table = read_sample_table("embeddings").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - 3 * np.eye(len(ids))
    nearest = ids[np.argsort(-similarities)[:, :5]]
    expected = {
        (n, vec_id) for n, top_k in zip(ids, nearest) if n % 50 == 0 for vec_id in top_k
    }
    actual = queries.similar_vectors(spark, sample_dir("sf0.01")).collect()
    assert len(actual) == len(expected)
    assert np.mean([(row.query_id, row.vec_id) in expected for row in actual]) >= 0.9


def test_report_digests_match_worked_example(spark, tmp_path):
    # The password is made up for the test.
    texts = ["é password=5ad0749aeeb4fff3e7 All rights reserved.", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )

    def run_report(report):
        return sort_rows(report(spark, str(tmp_path)).collect())

    def digest(text):
        return sha256(text.encode()).hexdigest()

    spans = "assign:2:29,hex:11:29"
    license_id = "LicenseRef-All-Rights-Reserved"
    assert run_report(queries.secret_findings) == [
        (1, 1, 0, 1, digest(spans), spans),
        (2, 0, 0, 0, digest(""), ""),
    ]
    assert run_report(queries.license_notices) == [
        (1, 1, license_id, 1.0, f"{license_id}:3:6"),
        (2, 0, "", 0.0, ""),
    ]
    assert run_report(queries.packed_pieces)[1][:5] == (
        2,
        0,
        0,
        1,
        zlib.crc32(b"\2\0\0\0"),
    )
    unchanged_row = (1, 5, 0, 0, False, [], "", digest(texts[0]), False)
    assert run_report(queries.repeated_passages)[0] == unchanged_row
