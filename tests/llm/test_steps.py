"""Test repartitioning a table to use all available cores."""

import pyarrow as pa
import pyarrow.parquet as pq

from shopmill.llm.steps import ensure_parallelism
from shopmill.session import clone_session
from tests.llm.texts import random_text
from tests.support import to_multiset

TEXTS = pa.table({"text": [*(random_text(i % 300, 50) for i in range(400)), None, ""]})


def test_repartitions_single_row_group_across_cores_and_preserves_rows(spark, tmp_path):
    pq.write_table(TEXTS, tmp_path / "texts.parquet")
    df = spark.read.parquet(str(tmp_path))
    repartitioned = ensure_parallelism(df)
    assert len(repartitioned.inputFiles()) == spark.sparkContext.defaultParallelism
    assert to_multiset(repartitioned) == to_multiset(df)


def test_does_not_rewrite_splittable_file(spark, tmp_path):
    pq.write_table(TEXTS, tmp_path / "texts.parquet", row_group_size=20)
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "16k"})
    df = session.read.parquet(str(tmp_path))
    assert ensure_parallelism(df) is df
