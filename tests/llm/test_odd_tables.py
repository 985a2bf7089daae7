"""Test every job and the pipeline on synthetic tables with nulls, duplicates, edge-case column names, or no rows."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartlens.__main__ import find_jobs
from cartlens.llm import jobs
from tests.llm.corpus import EDGE_CASE_ROWS, junk, prose

JOBS = find_jobs(jobs) | {"pipeline": corpus_pipeline.run}
NON_DOCUMENT_JOBS = ("nearest_embeddings", "packed_pieces", "token_shards", "pipeline")
EXTRA_COLUMNS = (
    "Score",
    "KEY",
    "Rate",
    "label",
    "draw",
    "count",
    "value",
    "held_out",
    "domain",
    "meta.url",
    "a `b",
)
DOCUMENT_ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + i, (prose if i % 3 else junk)(60, i)) for i in range(30)),
]


@pytest.fixture(scope="module", params=[None, 0], ids=["odd rows", "no rows"])
def data_dir(request, tmp_path_factory):
    doc_ids, texts = zip(*DOCUMENT_ROWS)
    labels = [(100 + i, int(i % 3 > 0), i % 2) for i in range(30)] + [
        (None, 1, 1),
        (0, None, None),
        (101, 1, 1),
    ]
    vectors = [
        (0, [1, 2]),
        (1, [3e38, 1]),
        (1, [3e38, 1]),
        (20, [1e-45, 0]),
        (40, None),
        (None, [1, math.nan]),
    ]
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "lang": [("en", None, "", "it's")[i % 4] for i in range(len(texts))],
            "source": [("a.b", None, "")[i % 3] for i in range(len(texts))],
            "n_chars": pa.nulls(len(texts), pa.int64()),
        },
        "labels": dict(zip(("doc_id", "quality", "toxic"), zip(*labels))),
        "embeddings": {
            "vec_id": [vec_id for vec_id, _ in vectors],
            "embedding": pa.array(
                [vector for _, vector in vectors], pa.list_(pa.float32())
            ),
        },
    }
    input_dir = tmp_path_factory.mktemp("tables")
    for name, columns in tables.items():
        extra_columns = dict.fromkeys(EXTRA_COLUMNS, ["extra"] * len(pa.table(columns)))
        pq.write_table(
            pa.table(columns | extra_columns)[: request.param],
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_preserves_row_count_and_excludes_extra_columns(spark, data_dir, name):
    result = JOBS[name](spark, data_dir).toArrow()
    n_documents = len(pq.read_table(f"{data_dir}/documents.parquet"))
    assert (
        bool(len(result)) == bool(n_documents)
        and len(set(result.column_names)) == result.num_columns
    )
    assert name in NON_DOCUMENT_JOBS or len(result) == n_documents
    assert not any("extra" in column.to_pylist() for column in result.columns)
