"""End-to-end and per-stage tests for the corpus pipeline. The email address in the test data is synthetic."""

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm.tables import SCHEMAS
from cartlens.workspace import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, junk, prose
from tests.llm.test_packing import (
    WORD_LEVEL,
    count_gapless_sequences,
    reference_packed_pieces,
)
from tests.support import SimulatedCrash, assert_rows, frame_of, crash_at_call

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write, in ID order, 100 high-quality documents, 30 low-quality, 20 near-duplicates and 20 with an email address."""
    texts = [prose(100 + i, i) for i in range(100)] + [junk(80, i) for i in range(30)]
    texts += [f"{text} More." for text in texts[:20]] + [
        f"{prose(70, -i)} Ask jo@example.com." for i in range(1, 21)
    ]
    rows = [
        (doc_id, text, "en", "small" if doc_id % 5 == 0 else "large", len(text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id in range(0, 130, 2)]
    input_dir = tmp_path_factory.mktemp("corpus")
    for name, table in {"documents": rows, "labels": labels}.items():
        create_small_dataframe(spark, table, SCHEMAS[name]).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


def test_pipeline_applies_every_stage_and_resumes_after_crash(
    spark, data_dir, tmp_path, monkeypatch
):
    with crash_at_call(corpus_pipeline, "resample", 1), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.delattr(corpus_pipeline, "drop_near_duplicates")
    placements = corpus_pipeline.run(spark, data_dir, str(tmp_path)).toArrow()

    stage_outputs = [
        frame_of(spark.read.parquet(f"{tmp_path}/{name}"), "doc_id")
        for name in list(STAGES)[:4]
    ]
    assert all(
        list(output) == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in stage_outputs
    )
    filtered, deduplicated, masked, resampled = stage_outputs
    assert filtered.doc_id.tolist() == [*range(100), *range(130, 170)]
    assert (
        deduplicated.doc_id.tolist()
        == masked.doc_id.tolist()
        == [*range(100), *range(150, 170)]
    )
    assert masked.text.equals(
        deduplicated.text.str.replace("jo@example.com", "[EMAIL]")
    )
    assert (masked.n_chars == masked.text.str.len()).all()
    assert (
        len(resampled.merge(masked)) == len(resampled) < len(masked)
        and (resampled.source == "small").mean() > 0.22
    )
    expected = reference_packed_pieces(
        zip(resampled.doc_id, resampled.text), WORD_LEVEL, 0, 2048
    )
    assert_rows(placements.drop_columns(["sequence_id", "offset"]), expected)
    count_gapless_sequences(frame_of(placements), 2048)
    doc_counts = (
        frame_of(corpus_pipeline.build_funnel_report(spark, data_dir, str(tmp_path)))
        .groupby("step")
        .n_documents.sum()
    )
    assert doc_counts.tolist() == [170, *map(len, stage_outputs)]


def test_resume_fails_when_input_files_are_added(spark, data_dir, tmp_path):
    input_dir = str(shutil.copytree(data_dir, tmp_path / "in"))
    with crash_at_call(corpus_pipeline, "drop_near_duplicates", 1), pytest.raises(
        SimulatedCrash
    ):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    late_df = create_small_dataframe(
        spark, [(170, prose(100, "late"), "en", "small", 1)], SCHEMAS["documents"]
    )
    late_df.write.parquet(f"{input_dir}/documents.parquet", mode="append")
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, data_dir, name, rows
):
    colliding_columns = {
        column: F.lit(column)
        for column in ("score", "kept", "key", "spans", "rate", "count", "length")
    }
    docs_df = create_small_dataframe(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    ).withColumns(colliding_columns)
    result = STAGES[name](spark, docs_df, data_dir).toArrow()
    assert bool(len(result)) == bool(rows)
    if name != "packing":
        assert result.column_names == docs_df.columns
        assert all(
            set(result[column].to_pylist()) <= {column} for column in colliding_columns
        )
