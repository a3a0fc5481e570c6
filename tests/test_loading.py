"""Tests for parsing the raw text dumps and for the jobs that load them."""

import gzip

import pytest

from halfstar.plans.files import create_data_folder
from halfstar.plans.loading import (
    build_rating_facts,
    load_movies_file,
    load_ratings_file,
    rejected_rating_lines,
)
from halfstar.sources.dumps import (
    deduplicate_movies,
    parse_movies,
    parse_ratings,
    read_lines,
    with_line_ids,
)
from halfstar.sources.tables import LINE_SCHEMA, read_table
from tests.support import session_settings, table

# Synthetic lines, deliberately malformed.
REJECTION_REASONS = {
    "  ": "blank",
    "\t": "field_count",
    "1::2::3::4::": "field_count",
    "x::2::NA::y": "bad_id",
    "1:::2::3::4": "bad_id",
    "1::2::3,5::y": "bad_rating",
    "1::2::0::y": "off_scale",
    "1::2::5.5::4": "off_scale",
    "1::2::4.50000000000000000001::4": "off_scale",
    "1::2::3::-4": "bad_ts",
    "1::2::3::4\n": "bad_ts",
}


def test_rejected_line_reports_first_failed_check(spark):
    parsed = parse_ratings(
        table(spark, zip([*REJECTION_REASONS, " 01 \t 2::00.50:: 4 "]), "line string")
    )
    assert dict(parsed.rejected.collect()) == REJECTION_REASONS
    assert parsed.accepted.collect() == [(1, 2, 0.5, 4)]


def test_deduplicate_movies_keeps_last_line_without_merging_fields(spark):
    lines_df = table(spark, [(9, "7::New"), (1, "007::Old (1990)::Drama")], LINE_SCHEMA)
    assert deduplicate_movies(parse_movies(lines_df).accepted).collect() == [
        (7, "New", "")
    ]


@pytest.mark.parametrize("block_bytes", ["1024", "128m"])
def test_line_ids_follow_file_order_regardless_of_input_splits(
    spark, tmp_path, block_bytes
):
    lines = [f"line {number}" if number % 50 else "" for number in range(1, 1_501)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:700]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[700:1_399]))
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("".join(f"{line}\n" for line in lines[1_399:]).encode())
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert sorted(
            with_line_ids(read_lines(spark, str(tmp_path))).collect()
        ) == list(enumerate(lines, start=1))


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (load_ratings_file, "rating_lines"),
        (load_movies_file, "movie_lines"),
        (build_rating_facts, "ratings"),
    ],
)
def test_load_quarantines_rejected_rows_unchanged_and_is_idempotent(
    spark, awkward_dir, store, job, source
):
    first_count, rerun_count = (
        job(spark, awkward_dir, store.folder.path).count() for _ in range(2)
    )
    quarantine_df = store.read("quarantine").drop("reason")
    source_df = read_table(spark, awkward_dir, source)
    assert (
        0
        < quarantine_df.count()
        == source_df.count() - first_count
        == source_df.count() - rerun_count
    )
    assert quarantine_df.exceptAll(source_df.select(quarantine_df.columns)).isEmpty()


def test_create_data_folder_handles_crlf_line_endings(spark, tmp_path):
    # The header line is included deliberately and should be rejected.
    (tmp_path / "ratings.dat").write_bytes(b"user::movie\r\n1::7::4.5::0\r\n")
    (tmp_path / "movies.dat").write_bytes(b"7::Alpha (1995)::Drama\r\n")
    data_dir = str(tmp_path / "tables")
    create_data_folder(
        spark, str(tmp_path / "ratings.dat"), str(tmp_path / "movies.dat"), data_dir
    )
    facts_df = build_rating_facts(spark, data_dir, str(tmp_path / "facts"))
    assert facts_df.collect() == [
        (2, 1, 7, 4.5, 0, "Alpha (1995)", "Drama", 1995, "1970-01")
    ]
    assert rejected_rating_lines(spark, data_dir).collect() == [
        (1, "user::movie", "field_count")
    ]
