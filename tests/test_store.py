"""Tests that publishing is atomic, tolerates interrupted jobs, and never deletes another writer's files."""

import pytest

from halfstar.sources.store import RETAINED_SNAPSHOTS, Store, fingerprint


def ids(store, name="numbers"):
    return sorted(row.id for row in store.read(name).collect())


def test_read_fails_before_first_snapshot_is_committed(store):
    with store.publish() as transaction:
        transaction.write("numbers", store.spark.range(1))
        with pytest.raises(FileNotFoundError, match="numbers"):
            store.read("numbers")
    assert ids(store) == [0]


def test_overwrite_and_append_leave_other_tables_unchanged(spark, store):
    with store.publish(colour="red") as transaction:
        transaction.write_all(numbers=spark.range(2), others=spark.range(1))
    with store.publish(size=3) as transaction:
        transaction.write("numbers", spark.range(5, 7))
        assert transaction.append("numbers", spark.range(9, 10)).count() == 1
    assert (ids(store), ids(store, "others")) == ([5, 6, 9], [0])
    assert store.current().notes == {"colour": "red", "size": 3}


def test_interrupted_publish_keeps_previous_snapshot_current(spark, store):
    with store.publish() as transaction:
        transaction.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.publish(late=True) as transaction:
        transaction.write("numbers", spark.range(7))
        raise InterruptedError
    assert ids(store) == [0, 1] and store.current().notes == {}


def test_empty_table_preserves_schema(spark, store):
    with store.publish() as transaction:
        transaction.write("numbers", spark.range(0))
    assert store.read("numbers").dtypes == [("id", "bigint")]


def test_writer_deletes_only_its_own_expired_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    with Store(spark, str(tmp_path)).publish() as transaction:
        transaction.write("numbers", spark.range(1))
    (previous_run_path,) = (tmp_path / "numbers").iterdir()

    store = Store(spark, str(tmp_path))
    for size in range(RETAINED_SNAPSHOTS + 2):
        with store.publish() as transaction:
            transaction.write("numbers", spark.range(size, numPartitions=1))
    assert len(list((tmp_path / "numbers").iterdir())) == RETAINED_SNAPSHOTS + 1
    assert previous_run_path.exists() and (tmp_path / "notes.txt").exists()


def test_publish_once_rebuilds_only_when_fingerprint_changes(store):
    builds = []
    for setting in (1, 1, 2):
        store.publish_once(builds.append, fingerprint(setting))
    assert len(builds) == 2


def test_fingerprint_changes_when_file_is_overwritten(spark, tmp_path):
    input_file = tmp_path / "odd [name] 100%.txt"
    fingerprints = []
    for text in ("one\n", "one\ntwo\n"):
        input_file.write_text(text)
        fingerprints += [fingerprint(spark.read.text(str(tmp_path))) for _ in range(2)]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] == fingerprints[3]


def test_fingerprint_distinguishes_queries_over_same_files(spark, typical_dir):
    lines = spark.read.parquet(f"{typical_dir}/rating_lines.parquet")
    assert fingerprint(lines) == fingerprint(
        spark.read.parquet(f"{typical_dir}/rating_lines.parquet")
    )
    assert (
        len(
            {
                fingerprint(df)
                for df in (lines, lines.where("line_id % 5 = 0"), lines.limit(9))
            }
        )
        == 3
    )
