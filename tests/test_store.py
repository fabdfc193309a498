"""Test table reads and writes."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from rookhouse.operators import joins
from rookhouse.session import use_smaller_splits, get_shared_folder
from rookhouse.sources.files import Inputs
from rookhouse.sources.paths import Folder
from rookhouse.sources.store import ConstraintError, Store, Table
from tests.builders import utc_time, make_dataframe, game, make_poll_row
from tests.comparison import collect_sorted_rows

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_failed_write_preserves_previous_table_version(spark, store_dir):
    table = Table(spark, store_dir)
    original_df = table.replace(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]), {"run": 1}
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(
            original_df.selectExpr(
                "key", "IF(value = 1, raise_error('stopped'), value) AS value"
            ),
            {"run": 2},
        )
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [("a", 1)],
        {"run": 1},
    )

    table.replace(make_dataframe(spark, "other INT", [(2,)]))
    assert (collect_sorted_rows(table.read()), table.notes()) == ([(2,)], {})
    assert collect_sorted_rows(original_df) == [("a", 1)]


def test_upsert_rewrites_only_affected_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), key=["key"])
    unaffected_files = set(
        table.upsert(
            make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]).coalesce(1)
        ).inputFiles()
    )
    table.upsert(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 2), ("c", 3)]).coalesce(1)
    )
    for _ in range(2):
        result_df = table.upsert(
            make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", None), ("d", 4)])
        )
        assert collect_sorted_rows(result_df) == [
            ("a", 1),
            ("b", None),
            ("c", 3),
            ("d", 4),
        ]
        assert unaffected_files < set(result_df.inputFiles())
    assert not any(
        Path(folder).name in file
        for folder in table.unused_folders()
        for file in result_df.inputFiles()
    )
    assert table.unused_folders()


def test_supersede_hides_old_rows_immediately_and_defers_file_rewrites(
    spark, store_dir
):
    table = Table(spark, store_dir)
    original_files = set(
        table.replace(
            make_dataframe(
                spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)]
            ).coalesce(1)
        ).inputFiles()
    )
    for value in (5, 6):
        updates_df = make_dataframe(
            spark, KEY_VALUE_SCHEMA, [("a", value), (None, value), ("new", value)]
        )
        result_df = table.supersede(
            updates_df.select("key"), updates_df, {"run": value}
        )
        assert collect_sorted_rows(result_df, "value") == [(3,)] + [(value,)] * 3
        assert original_files < set(result_df.inputFiles())
    assert collect_sorted_rows(table.read(since=1), "value") == [(6,)] * 3

    table.exchange(
        make_dataframe(spark, "key STRING", [("new",)]),
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 7)]),
    )
    expected = [(3,), (6,), (6,), (7,)]
    assert (
        collect_sorted_rows(table.read(), "value")
        == collect_sorted_rows(table.compact(), "value")
        == expected
    )
    assert (
        collect_sorted_rows(spark.read.parquet(*table.read().inputFiles()), "value")
        == expected
    )
    assert table.notes() == {"run": 6}
    assert sum("withdrawn-" in folder for folder in table.unused_folders()) == 2


def test_supersede_rewrites_files_when_delete_keys_exceed_limit_or_change_columns(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 1)
    table = Table(spark, store_dir, spread_by="key")
    empty_df = make_dataframe(spark, KEY_VALUE_SCHEMA, [])
    table.replace(
        make_dataframe(
            spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("c", 3), ("c", 4)]
        )
    )
    table.supersede(make_dataframe(spark, KEY_VALUE_SCHEMA, [("c", 4)]), empty_df)
    table.supersede(
        make_dataframe(spark, "key STRING", [("a",)]),
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 5)]),
    )
    result_df = table.supersede(make_dataframe(spark, "key STRING", [("b",)]), empty_df)
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(
            spark.read.parquet(*result_df.inputFiles()), "key", "value"
        )
        == [("a", 5), ("c", 3)]
    )


@pytest.mark.parametrize(
    "schema, rows",
    [
        (KEY_VALUE_SCHEMA, [("b", 1), ("b", 2)]),
        (KEY_VALUE_SCHEMA, [(None, 1)]),
        (KEY_VALUE_SCHEMA, [("b", None)]),
        ("key STRING, value STRING", [("b", "1")]),
    ],
)
def test_upsert_rejects_constraint_violations(spark, store_dir, schema, rows):
    table = Table(spark, store_dir, required=["value"], key=["key"])
    table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(ConstraintError):
        table.upsert(make_dataframe(spark, schema, rows))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_publish_text_does_not_overwrite_existing_file(spark, store_dir):
    folder = Folder(spark, store_dir)
    folder.publish_text("note.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note.json", "second")
    assert folder.read_text("note.json") == "first"


def test_inputs_read_supported_file_formats_and_store_tables(spark, tmp_path):
    (tmp_path / "roster.csv").write_text(
        'entry_no,username,online_platform,player_name\n1,"ann\n",,"Ann ""A"", jr"\n'
    )
    (tmp_path / "ingest_requests.json").write_text(
        json.dumps({"request_id": 1, "requested_at": "2024-03-01T10:00:00"})
    )
    Store(spark, str(tmp_path)).raw("player").append(
        make_dataframe(
            spark, "raw_player", [make_poll_row("ann", utc_time("10:00:00"), {})]
        )
    )
    inputs = Inputs(spark, str(tmp_path))
    assert collect_sorted_rows(inputs.table("roster")) == [
        (1, "ann\n", None, 'Ann "A", jr')
    ]
    assert collect_sorted_rows(inputs.table("ingest_requests")) == [
        (1, utc_time("10:00:00"), None)
    ]
    assert collect_sorted_rows(inputs.table("raw_player"), "username") == [("ann",)]
    assert inputs.table_or_empty("raw_games").isEmpty()
    with pytest.raises(FileNotFoundError):
        inputs.table("raw_games")


def test_use_smaller_splits_restores_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.minPartitionNum"
    with use_smaller_splits(session):
        assert (
            int(session.conf.get(config_key)) > session.sparkContext.defaultParallelism
        )
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, 3)
    with use_smaller_splits(session):
        assert session.conf.get(config_key) == "3"
    assert session.conf.get(config_key) == "3"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
