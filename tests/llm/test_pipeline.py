"""End-to-end tests for the corpus pipeline and jobs, covering empty input, reference SQL and the CLI."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from shopmill.jobs import load_reference_sql
from shopmill.llm import queries
from shopmill.llm.__main__ import main
from tests.llm.brute_force import has_contiguous_slots
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_intact,
    random_text,
)
from tests.support import to_multiset, lose_executors, physical_plan


def test_pipeline_applies_all_stages_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    item = random_text("item", 30)
    clean = {i: random_text(i, 50) for i in range(100)} | {
        100: None,
        101: "",
        None: random_text("no id", 9),
    }
    # Synthetic toxic documents; the last one is obfuscated and unlabeled.
    toxic = {i: f"{random_text(i, 50)} idiot" for i in range(200, 230)} | {
        230: "you 1d10t"
    }
    duplicates = {300: clean[1], 301: f"{clean[2]} edited"}
    texts = [
        *(clean | toxic | duplicates | {400: f"{random_text(400, 99)} {item}"}).items(),
        (3, clean[3]),
    ]
    extra_columns = {
        "lang": "en",
        "source": "web",
        **{name: name for name in CONFLICTING_COLUMNS},
    }
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, **extra_columns} for doc_id, text in texts
        ],
        "labels": [{"doc_id": i, "toxic": int(i in toxic)} for i in range(230)],
        "benchmark": [{"item_id": 1, "text": item}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, *args, **kwargs):
        assert (
            "Cartesian" not in (plan := physical_plan(writer._df))
            and "NestedLoop" not in plan
        )
        lose_executors(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    n_copies = to_multiset(row[:2] for row in rows)
    assert n_copies.keys() == clean.items() and set(n_copies.values()) == {1, 2}
    assert len(rows) == pytest.approx(1.5 * len(clean), abs=1)
    assert {row.shard for row in rows} == set(range(24)) and has_contiguous_slots(rows)
    assert_conflicting_columns_intact(rows)


@pytest.mark.parametrize(
    "job", [*queries.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_job_returns_no_rows_for_empty_tables(spark, supplied_dir, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(Path(supplied_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [job for job in queries.JOBS if load_reference_sql(job)]
)
def test_cli_job_output_matches_reference_sql(spark, supplied_dir, tmp_path, job):
    main([job.__name__, supplied_dir, str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result"))
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{supplied_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_reference_sql(job))
        assert result.columns == expected.columns
        assert to_multiset(result) == to_multiset(expected.fetchall())
