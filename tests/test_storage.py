from collections import Counter
from types import SimpleNamespace

import pytest

from patronage.concurrency import run_concurrently
from patronage.sources import storage, stored_table
from patronage.sources.stored_table import StoredTable
from tests.stops import stopped_while_writing


def make_key_value_df(spark, data):
    return storage.create_small_df(spark, list(data.items()), "key string, value int")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), ["key"])


def test_upserts_match_dict_updates_across_full_rewrite(spark, table, tmp_path):
    expected = {f"old {i}": i for i in range(600)}
    table.upsert(make_key_value_df(spark, expected).coalesce(1), "start")
    snapshots = []
    for batch in range(11):
        changes = {f"new {batch}": batch, [None, "old 7", ""][batch % 3]: batch or None}
        table.upsert(make_key_value_df(spark, changes).coalesce(1), str(batch))
        snapshots.append(expected := expected | changes)
        rows = table.read().collect()
        assert len(rows) == len(expected)
        assert dict(rows) == expected
    assert len(list(tmp_path.glob("*/*-full-*"))) == 2
    assert dict(table.read(through="1").collect()) == snapshots[1]


def test_upsert_is_idempotent_per_batch(spark, table):
    table.upsert(make_key_value_df(spark, {"a": 1}), "2024-01-31")
    table.upsert(make_key_value_df(spark, {"a": 2}), "2024-01-31")
    assert table.batches() == ["2024-01-31"]
    assert table.read().collect() == [("a", 1)]


def test_incomplete_write_is_ignored_and_can_be_retried(spark, table):
    table.replace(make_key_value_df(spark, {"a": 1}), "first")
    with stopped_while_writing("second"):
        table.upsert(make_key_value_df(spark, {"a": 2}), "second")
    assert table.read().collect() == [("a", 1)]
    table.upsert(make_key_value_df(spark, {"a": 3}), "second")
    assert table.read().collect() == [("a", 3)]


def test_key_lookup_finds_rows_across_versions(spark, table):
    keys_df = make_key_value_df(spark, {"a": 0, None: 0, "new": 0})
    assert table.missing(keys_df).count() == 3
    table.upsert(
        make_key_value_df(spark, {"a": 1, None: 2} | {str(i): i for i in range(900)})
    )
    for value in (3, 4):
        table.upsert(make_key_value_df(spark, {"a": value, "b": value}).coalesce(1))
    assert dict(table.read(keys_of=keys_df).collect()) == {"a": 4, None: 2}
    assert table.missing(keys_df).collect() == [("new", 0)]


def test_key_lookup_reads_all_versions_in_one_scan(spark, table):
    table.upsert(make_key_value_df(spark, {str(i): i for i in range(900)}))
    for value in (3, 4):
        table.upsert(make_key_value_df(spark, {"7": value}).coalesce(1))
    result_df = table.read(keys_of=make_key_value_df(spark, {"7": 0, "8": 0}))
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert dict(result_df.collect()) == {"7": 4, "8": 8}


@pytest.mark.parametrize("changes_outweigh", [True, False])
def test_lookup_and_rewrite_handle_null_and_duplicate_keys(
    spark, table, monkeypatch, changes_outweigh
):
    def make_duplicated_df(data):
        return (
            make_key_value_df(spark, data)
            .union(make_key_value_df(spark, data))
            .coalesce(1)
        )

    monkeypatch.setattr(stored_table, "MAX_CHANGE_VERSIONS", 2)
    full_version_bytes = 1 if changes_outweigh else 100
    monkeypatch.setattr(
        stored_table,
        "stored_bytes",
        lambda _, path: full_version_bytes if "-full-" in path else 1,
    )
    for data in ({None: 0, "": 0, "a": 0, "b": 0}, {None: 1, "b": 1}, {"b": None}):
        table.upsert(make_duplicated_df(data))
    expected = {(None, 1): 1, ("", 0): 2, ("b", None): 1}
    assert (
        Counter(
            table.read(keys_of=make_duplicated_df({None: 0, "": 0, "b": 0})).collect()
        )
        == expected
    )
    table.upsert(make_duplicated_df({"a": 3}))
    assert all("-full-" in file for file in table.read().inputFiles())
    assert Counter(table.read().collect()) == expected | {("a", 3): 2}


def test_partitioned_table_rejects_upserts(spark, tmp_path):
    df = make_key_value_df(spark, {"a": 1})
    table = StoredTable(
        spark, str(tmp_path), ["key"], schema=df.schema, partition_by=["value"]
    )
    with pytest.raises(ValueError, match="replaced whole"):
        table.upsert(df)


def test_expire_removes_only_versions_from_current_run(spark, table, tmp_path):
    table.replace(make_key_value_df(spark, {"a": 0}), "earlier")
    reopened_table = StoredTable(spark, table.path, table.keys)
    for batch in (1, 2, 3):
        reopened_table.replace(make_key_value_df(spark, {"a": batch}), str(batch))
        reopened_table.expire()
    assert sorted(path.name.split("-")[2] for path in tmp_path.glob("*/*")) == [
        "3",
        "earlier",
    ]
    assert reopened_table.read().collect() == [("a", 3)]


def test_scratch_scope_deletes_tables_unless_kept_for_outer_scope(spark):
    def list_scratch_tables():
        paths = storage.find_paths(
            spark, f"{storage.get_shared_dir(spark)}/*/*-scoped-*"
        )
        return [path.split("-")[-2] for path in paths]

    with storage.ScratchScope():
        with storage.ScratchScope() as inner_scope:
            run_concurrently(
                spark, [lambda: storage.materialize(spark.range(1), "scoped-step")]
            )
            result_df = inner_scope.keep(
                storage.materialize(spark.range(2), "scoped-result")
            )
            assert list_scratch_tables() == ["result", "step"]
        assert list_scratch_tables() == ["result"] and result_df.count() == 2
    assert list_scratch_tables() == []


def test_read_before_first_batch_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_scratch_tables_and_default_outputs_use_shared_dir(spark):
    shared_dir = storage.get_shared_dir(spark)
    assert all(
        shared_dir in path
        for path in storage.materialize(spark.range(3), "numbers").inputFiles()
    )
    first_dir, second_dir = (storage.JobOutput(spark, "job").folder for _ in range(2))
    assert first_dir.startswith(shared_dir)
    assert first_dir != second_dir


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_dir_uses_config_or_falls_back_to_default_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert (storage.get_shared_dir(configured_session), checkpoint_dirs) == (
        "hdfs:///scratch",
        [],
    )
    assert [
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs
