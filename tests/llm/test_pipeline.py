"""Tests that the packed output reflects every pipeline stage and preserves clean documents."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from planremit.llm import lines
from planremit.llm.packing import TOKENIZER_FILE
from tests.llm.corpus import (
    make_df,
    sort_rows,
    joined,
    make_edge_case_rows,
    generate_words,
)

BANNER = "Subscribe to our newsletter"
ARTICLE = generate_words(1, 200)
ITEM = generate_words(2, 30)
ROWS = [
    (1, f"{BANNER}\n{joined(ARTICLE)}"),
    (2, f"{BANNER}\n{joined(generate_words(3, 40))}"),
    (3, joined(ARTICLE[:100], ["edited"], ARTICLE[101:])),
    (4, joined(generate_words(4, 50), ITEM)),
    (5, "12345 67890"),
    (6, f"{BANNER}\n{joined(ARTICLE)}"),
    *make_edge_case_rows(),
]


def write_corpus(spark, data_dir, rows) -> str:
    documents_df = make_df(spark, rows).selectExpr(
        "*",
        "if(doc_id = 2, NULL, 'en') AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(
        spark, [(1, joined(ITEM))], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    inputs = {}

    def capture_input(name, stage):
        return name, lambda spark, df, data_dir: stage(
            spark, inputs.setdefault(name, df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [capture_input(*x) for x in corpus_pipeline.STAGES]
    )
    return inputs


def test_each_stage_takes_effect(spark, tmp_path, stage_inputs):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, ROWS))
    _, *intermediate_dfs = stage_inputs.values()
    assert [df.columns for df in intermediate_dfs] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4
    language_filtered, line_deduped, near_deduped, decontaminated = (
        sort_rows(df.select("doc_id", "text").collect()) for df in intermediate_dfs
    )

    assert language_filtered == sort_rows(
        row for row in ROWS if any(map(str.isalpha, row[1] or ""))
    )
    updated_texts = {2: joined(generate_words(3, 40))}
    assert line_deduped == sort_rows(
        (n, updated_texts.get(n, text)) for n, text in language_filtered if n != 6
    )
    assert intermediate_dfs[1].filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert near_deduped == sort_rows({row for row in line_deduped if row[0] != 3})
    assert decontaminated == [row for row in near_deduped if row[0] != 4]

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    pieces = packed_df.orderBy("start").collect()
    first_pieces = [row[:1] for row in pieces if not row.piece]
    assert sort_rows(first_pieces) == sort_rows(row[:1] for row in decontaminated)
    for doc_id, text in (row for row in decontaminated if row[0] != 9009):
        ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist()) == text


@pytest.mark.parametrize("name", ["language_id", "line_dedup"])
def test_filter_on_computed_column_evaluates_python_udf_once(
    spark, tmp_path, capsys, name
):
    documents_df = spark.read.parquet(
        f"{write_corpus(spark, tmp_path, ROWS[:2])}/documents.parquet"
    )
    dict(corpus_pipeline.STAGES)[name](spark, documents_df, str(tmp_path)).explain()
    (eval_node,) = re.findall(r"ArrowEvalPython .*", capsys.readouterr().out)
    assert eval_node.count("pythonUDF") == 1


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_line_dedup_with_large_index_matches_broadcast_result_without_sort(
    spark, monkeypatch, capsys
):
    columns = "doc_id", "text", "'en' AS lang", "'web' AS source", "0L AS n_chars"
    documents_df = make_df(spark, ROWS[:6]).selectExpr(*columns)
    expected = sort_rows(
        corpus_pipeline.deduplicate_lines(spark, documents_df, "").collect()
    )
    monkeypatch.setattr(lines, "MAX_BROADCAST_LINES", 0)
    cleaned_df = corpus_pipeline.deduplicate_lines(spark, documents_df, "")
    cleaned_df.explain()
    assert not re.search("Sort|Python", capsys.readouterr().out)
    assert sort_rows(cleaned_df.collect()) == expected and len(expected) == 5


@pytest.mark.parametrize("broadcast_lines", [lines.MAX_BROADCAST_LINES, 0])
def test_line_dedup_splits_text_once_regardless_of_line_count(
    spark, monkeypatch, capsys, broadcast_lines
):
    monkeypatch.setattr(lines, "MAX_BROADCAST_LINES", broadcast_lines)
    long_text = "\n".join(f"entry number {n}" for n in range(20_000))
    columns = "doc_id", "text", "'en' AS lang", "'web' AS source", "0L AS n_chars"
    documents_df = make_df(
        spark, [(1, BANNER), (2, f"{BANNER}\n{long_text}"), (3, f"{BANNER}\n ")]
    )
    cleaned_df = corpus_pipeline.deduplicate_lines(
        spark, documents_df.selectExpr(*columns), ""
    )
    cleaned_df.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == [
        (1, BANNER),
        (2, long_text),
    ]
