"""Test that fill-in-the-middle frames match plain string slicing and round-trip to the original text."""

import hashlib
from itertools import accumulate, pairwise

import pytest
from zstandard import ZstdDecompressor

from halfstar.llm.frames import decompress
from halfstar.llm.infilling import (
    InfillingConfig,
    Sentinels,
    frames_to_text,
    fill_in_middle,
    rearrange_sections,
    restore_original,
    store_frames,
)
from halfstar.llm.queries import infilled_documents
from halfstar.llm.queries_sql import INFILLED_DOCUMENTS_SQL
from halfstar.runtime.session import ARROW_BATCH_SETTING
from tests.llm.made_up_corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
    query_documents,
)
from tests.support import assert_same_rows, get_dataset_dir, get_physical_plan


def reference_infilling(doc_id, text, config):
    text, sentinels = text or "", config.sentinels
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    random_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    has_sentinel = any(
        sentinel in text
        for sentinel in (sentinels.prefix, sentinels.suffix, sentinels.middle)
    )
    if (
        not text
        or has_sentinel
        or doc_id is None
        or random_values[2] % 100 >= config.rearranged
    ):
        return doc_id, len(text), "plain", None, None, text
    start, end = sorted(value % (len(text) + 1) for value in random_values[:2])
    prefix = sentinels.prefix + text[:start]
    middle = sentinels.middle + text[start:end]
    suffix = sentinels.suffix + text[end:]
    form, context = (
        ("spm", suffix + prefix)
        if random_values[3] % 100 < config.suffix_first
        else ("psm", prefix + suffix)
    )
    return doc_id, len(text), form, start, end - start, context + middle


@pytest.mark.parametrize(
    "frame_chars, settings",
    [
        (3, InfillingConfig()),
        (8192, InfillingConfig()),
        (50, InfillingConfig(100, 50, 7, Sentinels("'", "😀", "<M>"))),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, frame_chars, settings):
    texts = [
        "x",
        "ab",
        "😀é漢\x00z",
        "a<S>b",
        "<P",
        "<<M<S<P",
        "P>S>M>",
        generate_text(1),
    ]
    rows = edge_case_documents() + list(enumerate(texts * 25))
    rearranged = fill_in_middle(documents(spark, rows), settings, frame_chars)
    assert to_multiset(frames_to_text(rearranged)) == to_multiset(
        reference_infilling(*row, settings) for row in rows
    )
    restored = restore_original(
        rearranged.select("doc_id", "form", "frames"), settings.sentinels
    )
    assert to_multiset(
        restored.select("doc_id", decompress("restored"))
    ) == to_multiset((doc_id, text or "") for doc_id, text in rows)


def test_rewrites_only_split_frames_and_keeps_output_seekable(spark, tmp_path):
    docs = documents(spark, [(n, generate_text(n, 400)) for n in range(20)])
    stored = store_frames(docs, str(tmp_path / "frames"), frame_chars=100)
    original_frames = {
        row.doc_id: {frame.data for frame in row.frames} for row in stored.collect()
    }
    rearranged = rearrange_sections(stored)
    assert "Exchange" not in get_physical_plan(rearranged)
    for row in rearranged.collect():
        assert (
            len(original_frames[row.doc_id] - {frame.data for frame in row.frames}) <= 2
        )
        lengths = [
            len(ZstdDecompressor().decompress(frame.data).decode())
            for frame in row.frames
        ]
        assert [frame[:2] for frame in row.frames] == list(
            pairwise(accumulate(lengths, initial=0))
        )


def test_typical_documents_match_reference_sql_and_session_config_is_unchanged(spark):
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_SETTING)
    actual = infilled_documents(session, get_dataset_dir("sf0.01"))
    assert_same_rows(
        actual, query_documents(INFILLED_DOCUMENTS_SQL, get_dataset_dir("sf0.01"))
    )
    assert session.conf.get(ARROW_BATCH_SETTING, None) is None


def test_later_epoch_accepts_only_sentinels_checked_at_write_time(spark, tmp_path):
    rows = [(n, "a [MID] b" if n % 2 else "a <M> b") for n in range(10)]
    path = str(tmp_path / "frames")
    store_frames(documents(spark, rows), path)
    stored = spark.read.parquet(path)
    next_epoch_config = InfillingConfig(seed=2)
    assert to_multiset(
        frames_to_text(rearrange_sections(stored, next_epoch_config))
    ) == to_multiset(reference_infilling(*row, next_epoch_config) for row in rows)
    with pytest.raises(ValueError, match="MID"):
        rearrange_sections(stored, InfillingConfig(sentinels=Sentinels(middle="[MID]")))


def test_empty_input_returns_no_rows(spark):
    assert restore_original(fill_in_middle(documents(spark, []))).collect() == []
