"""Queries that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.chat import TokenBudget, format_windows
from halfstar.llm.classifier import classify_quality
from halfstar.llm.collocations import (
    CollocationConfig,
    select_top_collocations,
    mine_collocations,
)
from halfstar.llm.corpus import read_corpus_table
from halfstar.llm.frames import sha256_of
from halfstar.llm.infilling import InfillingConfig, fill_in_middle, restore_original
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.mixing import (
    SINGLE_EPOCH_QUOTA,
    SCHEDULE_COLUMNS,
    SourceLayout,
    SourceQuota,
    MixtureTargets,
    compute_balanced_targets,
    mix_sources,
)
from halfstar.llm.packing import build_packing_manifest
from halfstar.llm.pii import find_personal_data, with_pii_spans
from halfstar.llm.pii_mentions import BASE_KINDS, DISCOVERED_KIND
from halfstar.llm.quality import assess_quality
from halfstar.llm.saved_classifier import load_classifier, write_classifier
from halfstar.llm.search import quantize_vectors, top_matches
from halfstar.llm.sharding import shard_names, write_shards
from halfstar.llm.simhash import group_near_duplicates
from halfstar.llm.substrings import remove_repeats
from halfstar.llm.thresholds import threshold_report
from halfstar.llm.tokens import TokenizerConfig
from halfstar.runtime.files import new_scratch_path
from halfstar.runtime.materialize import stage
from halfstar.sources.store import Store

BY_SIZE = SourceLayout(size="size")
HELD_OUT = "crc32(binary(string(doc_id))) % 3 = 1"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed 2048-token sequences, with a checksum of its token ids."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir), TokenizerConfig.word_bpe(tokenizer_dir)
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the exact top-k matches among all embeddings for each one whose id is a multiple of ``query_every``."""
    vectors = quantize_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_matches(vectors.where(f"vec_id % {query_every} = 0"), vectors, k).drop(
        "postings_read"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, its probability of being good, and whether it passes the filter."""
    verdicts = assess_quality(read_corpus_table(spark, data_dir)).verdicts
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select("doc_id", *signal_columns, "base_failed", "kept", "p_good")


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    tokens: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_windows(
        turns, TokenizerConfig.word_bpe(tokenizer_dir), TokenBudget(tokens)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return removal counts and a hash of the remaining text."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    summary = aliased_exprs(
        n_spans="bigint(size(spans))", kept_sha256="sha2(kept, 256)"
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII counts by kind, a hash of those spans, and all spans including discovered ones."""

    def serialize_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in BASE_KINDS
    }
    base_spans_sql = serialize_spans_sql(
        f"filter(spans, span -> span.kind != '{DISCOVERED_KIND}')"
    )
    summary = aliased_exprs(
        **counts,
        base_sha256=f"sha2({base_spans_sql}, 256)",
        spans=serialize_spans_sql("spans"),
    )
    return with_pii_spans(docs, find_personal_data(docs)).select("doc_id", *summary)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document part to a slot, interleaving sources in proportion to their share of the corpus."""
    return _build_mixture_schedule(
        _load_document_sizes(spark, data_dir), SINGLE_EPOCH_QUOTA
    )


def weighted_mixture(
    spark: SparkSession, data_dir: str, weights: str | None = None, max_epochs: int = 4
) -> DataFrame:
    """Schedule a corpus-sized mixture, upsampling or downsampling sources to reach their target weights.

    ``weights`` has the format ``web=5,books=3,*=2``. If omitted, sources are balanced as far as ``max_epochs`` allows.
    """
    doc_sizes = _load_document_sizes(spark, data_dir)
    if weights:
        return _build_mixture_schedule(
            doc_sizes, MixtureTargets.parse(weights, max_epochs)
        )
    return _build_mixture_schedule(
        doc_sizes,
        compute_balanced_targets(doc_sizes, max_epochs=max_epochs, layout=BY_SIZE),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component, linking at Hamming distance <= 2."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir), radius=2, shingle_words=3
    )
    hex_fingerprint = aliased_exprs(
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )
    return groups.select("doc_id", *hex_fingerprint, "component_id", "group_size")


def sharded_documents(
    spark: SparkSession, data_dir: str, shards: int = 64, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards, then read the files back and return each document's shard and slot."""
    written = write_shards(
        read_corpus_table(spark, data_dir),
        output_dir or new_scratch_path(spark),
        shard_names(shards),
    )
    text_summary = aliased_exprs(
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        text_crc32="crc32(binary(coalesce(text, '')))",
    )
    return written.select("doc_id", "shard", "slot", *text_summary)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, the positions of its base phrases, and a confidence score."""
    labels = aliased_exprs(
        base_labels="array_join(base_labels, ',')", labels="array_join(labels, ',')"
    )
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *labels, "score"
    )


def top_collocations(
    spark: SparkSession, data_dir: str, count: int = 2000, min_count: int = 30
) -> DataFrame:
    """Return the top-scoring collocations of two to four words per language, with the counts used to score them."""
    return select_top_collocations(
        mine_collocations(
            read_corpus_table(spark, data_dir), CollocationConfig(min_count)
        ),
        count,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good. Labels for a third of the ids are held out for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(f"NOT {HELD_OUT}")
    scores = classify_quality(read_corpus_table(spark, data_dir), train_labels).scores
    return scores.select(
        "doc_id", *aliased_exprs(held_out=HELD_OUT), "score", "predicted"
    )


def train_quality_classifier(
    spark: SparkSession, data_dir: str, output_dir: str, steps: int = 20
) -> DataFrame:
    """Train and save the ``quality_scores`` classifier, and evaluate each threshold on the held-out labels."""
    store = Store(spark, output_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    result = classify_quality(
        read_corpus_table(spark, data_dir), labels.where(f"NOT {HELD_OUT}")
    )
    with store.publish() as snapshot:
        write_classifier(result.model, snapshot)
        snapshot.write(
            "thresholds",
            threshold_report(result.scores, labels.where(HELD_OUT), steps=steps),
        )
    return store.read("thresholds")


def score_with_saved_classifier(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score the documents with a saved classifier in a single pass, without labels or a shuffle."""
    scores = load_classifier(Store(spark, model_dir)).score(
        read_corpus_table(spark, data_dir)
    )
    return scores.select("doc_id", "score", "predicted")


def infilled_documents(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with hashes of the output and restored text."""
    restored = restore_original(
        fill_in_middle(read_corpus_table(spark, data_dir), InfillingConfig(seed=seed))
    )
    digests = sha256_of("frames").alias("output_sha256"), sha256_of("restored").alias(
        "restored_sha256"
    )
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def _load_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", *aliased_exprs(size="char_length(text) + 1")
        )
    )


def _build_mixture_schedule(
    doc_sizes: DataFrame, targets: MixtureTargets | SourceQuota
) -> DataFrame:
    return mix_sources(doc_sizes, targets, BY_SIZE).select(
        "doc_id", "source", *SCHEDULE_COLUMNS
    )
