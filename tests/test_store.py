import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartlens import workspace
from cartlens.sources.store import Store
from cartlens.workspace import create_small_dataframe
from tests.support import assert_rows, at


def test_replace_does_not_delete_files_or_duplicate_rows(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    Store(spark, tmp_path).replace("ids", spark.range(3))
    existing_files = {path for path in tmp_path.rglob("*") if path.is_file()}
    Store(spark, tmp_path).replace("ids", spark.range(2))
    assert_rows(Store(spark, tmp_path).read("ids"), [(0,), (1,)])
    assert all(path.exists() for path in existing_files)


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("ids", spark.range(1))
    with pytest.raises(Exception, match="stopped"), store.transaction():
        store.append("ids", spark.range(5))
        store.note(done=True)
        store.replace_all(
            whole=spark.range(1),
            broken=spark.range(1).select(F.raise_error("stopped").cast("int")),
        )
    for reader in (store, Store(spark, tmp_path)):
        assert_rows(reader.read("ids"), [(0,)])
        assert not reader.notes and "whole" not in reader


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.note(by="one")
    with pytest.raises(FileExistsError):
        second_writer.note(by="other")
    assert Store(spark, tmp_path).notes == {"by": "one"}


def test_store_loads_latest_version(spark, tmp_path):
    for version in range(11):
        Store(spark, tmp_path).note(version=version)
        assert Store(spark, tmp_path).notes == {"version": version}


def test_append_matches_columns_by_name(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append("rows", create_small_dataframe(spark, [(1, "x")], "a int, b string"))
    store.append("rows", create_small_dataframe(spark, [(2.5, 2)], "c double, a int"))
    with pytest.raises(TypeError, match="type of a"):
        store.append("rows", create_small_dataframe(spark, [("3",)], "a string"))
    assert_rows(store.read("rows"), [(1, "x", None), (2, None, 2.5)])


@pytest.mark.parametrize(
    "last_changes", [([(4, 40), (1, 11)], [(1, 12)]), ([(1, 11)], [(4, 40), (1, 12)])]
)
def test_upserts_survive_compaction(spark, tmp_path, monkeypatch, last_changes):
    monkeypatch.setattr("cartlens.sources.store.PARTS_PER_MERGE", 3)
    store = Store(spark, tmp_path)
    with store.transaction():
        for changes in ([(1, 10), (2, 20), (3, 30)], [(2, None)], *last_changes):
            store.upsert(
                "rows",
                create_small_dataframe(spark, changes, "key int, value int"),
                ["key"],
            )
    assert_rows(store.read("rows"), [(1, 12), (2, None), (3, 30), (4, 40)])
    assert len(store.paths("rows")) == 2


def test_appends_are_compacted_without_rewriting_old_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartlens.sources.store.PARTS_PER_MERGE", 3)
    paths_per_append = []
    for i in range(17):
        Store(spark, tmp_path).append("ids", spark.range(i, i + 1, 1, 1))
        paths_per_append.append(Store(spark, tmp_path).paths("ids"))
    assert_rows(Store(spark, tmp_path).read("ids"), zip(range(17)))
    assert (
        max(map(len, paths_per_append)) == 5
        and len({paths[0] for paths in paths_per_append[8:]}) == 1
    )


@pytest.mark.parametrize("keep", [workspace.materialize, workspace.materialize_columns])
def test_release_deletes_only_materialized_data(spark, tmp_path, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    stored_df = Store(spark, tmp_path).replace("ids", spark.range(2))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    materialized_df = keep(stored_df)
    workspace.release_materialized(stored_df, materialized_df.select("id"))
    assert materialized_df.count() == 2
    workspace.release_materialized(materialized_df)
    assert (
        set(checkpoint_dir.rglob("part-*")) == existing_files and stored_df.count() == 2
    )


def test_csv_round_trip(spark, tmp_path):
    texts = [
        None,
        " padded ",
        'a "quote", a comma',
        "back\\",
        '\\"',
        "two\nlines",
        "#first",
        "NaN",
        "🌿",
    ]
    local_time = datetime(2023, 4, 2, 2, 30)
    rows = [
        (text, 2**62 + 1, math.pi * 1e-7, at(microseconds=i), local_time)
        for i, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "text string, id bigint, price double, time timestamp, clock timestamp_ntz",
    )
    assert_rows(Store(spark, tmp_path).replace("rows", df, "csv"), rows)


def test_checkpoints_and_outputs_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    workspace.materialize(spark.range(1))
    assert set(checkpoint_dir.rglob("rdd-*")) > existing_checkpoints
    assert Store(spark).folder.startswith(f"file:{checkpoint_dir}/")


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
