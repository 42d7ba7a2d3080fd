"""Test table reads after full overwrites, incremental writes and failed writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from quarterhouse.session import materialize, scratch_folder
from quarterhouse.sources.local import create_local_df
from quarterhouse.sources.table import Table
from tests.compare import sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), ["city"])


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "city string, value int")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_partition_values_and_column_order_round_trip(table, frame):
    rows = [("007", 1), ("a/b=c%20[d]*", 2), ("são brás", 3), (None, 4)]
    table.replace(frame(*rows))
    assert sorted_rows(table.read()) == rows
    table.replace_partitions(frame(("007", 5)))
    assert sorted_rows(table.read()) == [("007", 5), *rows[1:]]
    table.replace_partitions(frame(), [(city,) for city, _ in rows[1:3]])
    assert sorted_rows(table.read()) == [("007", 5), (None, 4)]


def test_empty_table_preserves_schema(table, frame):
    table.replace(frame())
    table.replace_partitions(frame())
    assert (table.read().dtypes, table.read().count()) == (frame().dtypes, 0)


def test_replace_overwrites_all_partitions_and_schema(table, frame):
    table.replace(frame(("a", 1), ("b", 2)))
    table.replace(
        table.read().where("city = 'a'").select("city", lit("x").alias("note"))
    )
    assert table.read().columns == ["city", "note"]
    assert sorted_rows(table.read()) == [("a", "x")]


def test_replace_partitions_reuses_files_of_other_partitions(table, frame):
    table.replace(frame(("a", 1), ("b", 2)))
    partition_a_files = {file for file in table.read().inputFiles() if "city=a" in file}
    table.replace_partitions(frame(("b", 3), ("c", 4)).withColumn("note", lit("x")))
    assert sorted_rows(table.read()) == [("a", 1, None), ("b", 3, "x"), ("c", 4, "x")]
    assert partition_a_files < set(table.read().inputFiles())


def test_append_keeps_duplicates_until_their_partition_is_replaced(table, frame):
    table.append(frame(("a", 1), ("b", 1)))
    table.append(frame(("a", 1), ("b", 1)))
    table.replace_partitions(frame(("b", 2)))
    assert sorted_rows(table.read()) == [("a", 1), ("a", 1), ("b", 2)]


def test_append_rejects_column_type_change(table, frame):
    table.replace(frame(("a", 1)))
    with pytest.raises(TypeError, match="value"):
        table.append(frame(("b", 2)).withColumn("value", lit("two")))
    assert sorted_rows(table.read()) == [("a", 1)]


@pytest.mark.parametrize("schema", [None, "city string, value int"])
def test_direct_parquet_read_fails_instead_of_returning_duplicates(
    spark, table, frame, schema
):
    table.replace(frame(("a", 1)))
    table.replace(frame(("a", 2)))
    with pytest.raises(Exception, match="read-this-table-through-quarterhouse"):
        spark.read.load(table.path, "parquet", schema).collect()


def test_concurrent_write_conflict_raises_and_preserves_first_commit(
    table, frame, monkeypatch
):
    def write_with_concurrent_commit(df):
        monkeypatch.undo()
        version = Table._write(table, df, arranged=False)
        table.append(frame(("a", 1)))
        return version

    monkeypatch.setattr(table, "_write", lambda df, _: write_with_concurrent_commit(df))
    with pytest.raises(FileExistsError):
        table.append(frame(("b", 2)))
    assert sorted_rows(table.read()) == [("a", 1)]


def test_reads_have_snapshot_isolation(table, frame):
    table.replace(frame(("a", 1)))
    snapshot_df = table.read()
    table.replace(frame(("a", 2)))
    assert sorted_rows(snapshot_df) == [("a", 1)]


@pytest.mark.parametrize(
    "write", [Table.replace, Table.replace_partitions, Table.append]
)
def test_failed_write_leaves_rows_and_progress_unchanged(
    table, frame, stop_writes, write
):
    table.replace(frame(("a", 1)), progress={"step": 1, "owner": "test"})
    with stop_writes(table):
        write(table, frame(("a", 2)), progress={"step": 2})
    assert (sorted_rows(table.read()), table.progress()["step"]) == ([("a", 1)], 1)

    table.replace(frame(("a", 3)), progress={"step": 3})
    assert (sorted_rows(table.read()), table.progress()) == (
        [("a", 3)],
        {"step": 3, "owner": "test"},
    )


def test_superseded_folders_contain_exactly_the_unreferenced_files(
    table, frame, stop_writes
):
    table.replace(frame(("a", 1), ("b", 2)))
    with stop_writes(table):
        table.append(frame(("c", 9)))
    table.replace_partitions(frame(("b", 3)))

    unreferenced_files = {
        file
        for folder in table.superseded_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    remaining_names = {
        file.name
        for file in set(Path(table.path).rglob("*.parquet")) - unreferenced_files
    }
    assert len(unreferenced_files) == 2
    assert remaining_names == {Path(file).name for file in table.read().inputFiles()}


def test_scratch_folder_is_under_checkpoint_dir(spark, frame):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "test").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(frame(("a", 1))).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "test")


def test_replace_partitions_preserves_unaffected_nested_partitions(spark, tmp_path):
    def make_df(*rows):
        return create_local_df(spark, rows, "city string, quarter string, value int")

    table = Table(spark, str(tmp_path / "nested"), ["city", "quarter"])
    table.replace(
        make_df(*((city, quarter, 0) for city in ("a}", "b", "c") for quarter in "12"))
    )
    table.replace_partitions(make_df(("b", "1", 1)))
    table.replace_partitions(make_df(("a}", "3", 2)), [("a}", "2"), ("b", "2")])
    expected = [
        ("a}", "1", 0),
        ("a}", "3", 2),
        ("b", "1", 1),
        ("c", "1", 0),
        ("c", "2", 0),
    ]
    assert sorted_rows(table.read()) == expected
    assert table.partitions() == {row[:2] for row in expected}
    assert table.partitions() == set(sorted_rows(table.files().drop("path")))
    assert len(table.superseded_folders()) == 3
