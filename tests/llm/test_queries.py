"""Tests for the LLM corpus jobs and the end-to-end pipeline."""

from __future__ import annotations

import inspect
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from clickstrata.definitions import definition
from clickstrata.llm import cli, queries
from clickstrata.llm.tokens import tokenizer_file
from clickstrata.sources.datasets import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
FUNCTIONS = [
    function for _, function in inspect.getmembers(queries, inspect.isfunction)
]
JOBS = [
    job
    for job in FUNCTIONS
    if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_return_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_reports_return_counts_offsets_and_digests(spark, tmp_path):
    # Synthetic PII and credentials.
    text = f"10.1.2.3 a@b.example user=ann token={'0a' * 16}"
    data_dir = write_tables(
        tmp_path,
        documents=[(1, text), (2, None)],
        benchmark=[(10, "User ann"), (9, "b example")],
    )

    secret_spans = "assign:30:68,hex:36:68"
    pii_spans = "email:9:20,ip:0:8"
    empty_digest = sha256_hex("")
    assert sort_rows(queries.credential_report(spark, data_dir).collect()) == [
        (1, 1, 0, 1, sha256_hex(secret_spans), f"identifier:26:29,{secret_spans}"),
        (2, 0, 0, 0, empty_digest, ""),
    ]
    assert sort_rows(queries.personal_data_report(spark, data_dir).collect()) == [
        (1, 1, 1, 0, 0, sha256_hex(pii_spans), pii_spans),
        (2, 0, 0, 0, 0, empty_digest, ""),
    ]
    assert sort_rows(queries.contamination_report(spark, data_dir).collect()) == [
        (1, 11, 4, 2, sha256_hex("10,9"), True),
        (2, 0, 0, 0, empty_digest, False),
    ]
    assert sort_rows(queries.near_duplicate_report(spark, data_dir).collect())[1] == (
        2,
        "0" * 16,
        2,
    )


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, data_root, tmp_path) -> str:
    """Provide the sample dataset, or edge cases plus synthetic texts with a shared footer and benchmark overlap."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    footer_docs = [
        (
            index,
            f"{generate_text(index, index * 4)}\n\nPage {index} of our SITE{'!' * index}",
        )
        for index in range(40)
    ]
    documents = [
        (*row, "en", [None, "site"][index % 2], 0)
        for index, row in enumerate([*footer_docs, *EDGE_CASE_ROWS] * 2)
    ]
    items = [
        (10, generate_text(20, 15).upper()),
        (9, generate_text(20, 14)),
        (9, generate_text(20, 14)),
        (None, "same row"),
        (3, None),
    ]
    return write_tables(tmp_path, documents=documents, benchmark=items)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (queries.quality_rule_report, "llm/rule_verdicts"),
        (queries.contamination_report, "llm/benchmark_hits"),
    ],
)
def test_report_matches_sql_definition(spark, corpus_dir, job, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            job(spark, corpus_dir), connection.sql(definition(name)).to_arrow_table()
        )


def test_cli_exposes_all_jobs_and_never_overwrites_output(spark, tmp_path):
    assert set(cli.JOBS) == set(JOBS)
    arguments = [
        "near_duplicate_report",
        write_tables(tmp_path, documents=[(2, "a"), (1, "A")]),
        f"{tmp_path}/groups",
    ]
    options = cli.build_parser(cli.JOBS).parse_args(arguments)
    cli.run_and_save_job(spark, options)
    assert [
        row.component_id for row in spark.read.parquet(options.output).collect()
    ] == [1, 1]
    with pytest.raises(FileExistsError):
        cli.run_and_save_job(spark, options)


@pytest.mark.parametrize(
    ("label", "folds", "held_out"), [("toxic", 4, 2), ("quality", 5, 0)]
)
def test_training_labels_exclude_held_out_fold(spark, tmp_path, label, folds, held_out):
    data_dir = write_tables(tmp_path, labels=[(doc_id, 1, 1) for doc_id in range(50)])
    expected = {
        doc_id
        for doc_id in range(50)
        if zlib.crc32(str(doc_id).encode()) % folds != held_out
    }
    assert {
        row.doc_id for row in queries.training_labels(spark, data_dir, label).collect()
    } == expected


@pytest.mark.parametrize(
    ("job", "label", "rare", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.9),
        (queries.quality_scores, "quality", 0, 0.97),
    ],
)
def test_classifier_meets_min_f1_on_held_out_documents(
    spark, data_root, job, label, rare, least_f1
):
    data_dir = str(data_root / "sf0.1")
    scored_rows = (
        job(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    predicted_ids, true_ids = (
        {row.doc_id for row in scored_rows if row[column] == rare}
        for column in ("predicted", label)
    )
    assert (
        2 * len(predicted_ids & true_ids) / (len(predicted_ids) + len(true_ids))
        >= least_f1
    )


@pytest.fixture
def planted(tmp_path) -> str:
    """Write clean documents (IDs 0-199), low-quality texts, duplicates, a benchmark passage and a synthetic email."""
    clean = [(index, generate_text(index, 60 + index)) for index in range(200)]
    low_quality = [
        (index, generate_text(index, index - 140).replace(" ", "### "))
        for index in range(200, 300)
    ]
    special_cases = [
        (300, clean[7][1]),
        (301, clean[8][1].replace(" ", "\n", 3)),
        clean[9],
        (303, None),
    ]
    special_cases += [
        (304, f"{generate_text(304, 80)} {generate_text(999, 20)}"),
        (305, f"{generate_text(305, 80)} ann@shop.example"),
    ]
    documents = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in [*clean, *low_quality, *special_cases]
    ]
    labels = [(doc_id, int(doc_id < 200), 0) for doc_id in range(0, 300, 2)]
    return write_tables(
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, generate_text(999, 20))],
    )


def test_pipeline_packs_only_clean_and_redacted_documents(spark, planted):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    tokens_by_doc = {}
    for segment in corpus_pipeline.run(spark, planted).orderBy("start").collect():
        assert segment.ids_crc32 == zlib.crc32(segment.ids)
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            memoryview(segment.ids).cast("I")
        )
    expected = {index: generate_text(index, 60 + index) for index in range(200)} | {
        305: f"{generate_text(305, 80)} [EMAIL]"
    }
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_schema(spark, planted, stage):
    docs_df = read_table(spark, planted, "documents")
    edge_case_df = spark.createDataFrame(
        [(*row, None, None, None) for row in EDGE_CASE_ROWS], docs_df.schema
    )
    input_df = with_conflicting_columns(docs_df.union(edge_case_df))
    result_df = stage(spark, input_df, planted)
    assert result_df.dtypes == input_df.dtypes
    assert (
        result_df.filter(
            (col("doc_id") < 200) & (col("n_chars") == length("text"))
        ).count()
        >= 200
    )
