"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the columns
of ``documents``, including any extra ones, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, crc32

from halfstar.llm.corpus import read_corpus_table
from halfstar.llm.mixing import (
    SINGLE_EPOCH_QUOTA,
    SourceLayout,
    SourceQuota,
    MixtureTargets,
    mix_documents,
)
from halfstar.llm.ordered_packing import pack_in_order
from halfstar.llm.pii import find_personal_data, redact
from halfstar.llm.quality import keep_good_documents
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.tokens import TokenizerConfig
from halfstar.runtime.files import ScratchDirectory
from halfstar.runtime.materialize import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weakly supervised quality rules.

    Null and empty texts are dropped, and very long texts are evaluated in full. Duplicate rows get the same result,
    and nulls in other columns have no effect.
    """
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking SimHashes of three-word shingles within Hamming distance 2.

    The smallest id is kept, with nulls ordered last, and duplicate rows collapse to one. Texts without words form a
    single cluster, and very long texts are hashed in full.
    """
    return drop_near_duplicates(docs, radius=2, shingle_words=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace validated and discovered identifiers with their PII type, and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and very long texts are redacted in a
    single pass.
    """
    redacted = redact(docs, find_personal_data(docs))
    return redacted.withColumn(
        "n_chars", char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    targets: MixtureTargets | SourceQuota = SINGLE_EPOCH_QUOTA,
) -> DataFrame:
    """Interleave documents so that each source maintains its target share of characters throughout the output.

    By default a source's target is its share of the corpus, so every row appears exactly once. Only custom ``targets``
    drop or repeat documents. A null source is treated as its own source, a null size counts as 1, and a very long
    document is placed where its first block is scheduled.
    """
    return mix_documents(docs, targets, SourceLayout(size="n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into 2048-token sequences, following the mixed order.

    All rows are packed, including duplicates. A null or empty text yields only the EOS token, and a very long text is
    split into multiple chunks.
    """
    return pack_in_order(docs, TokenizerConfig.word_bpe()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    targets: MixtureTargets | SourceQuota = SINGLE_EPOCH_QUOTA,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory.

    ``targets`` sets the source mixture weights, for example ``MixtureTargets({"books": 3, "web": 1})``.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_dir = None
    for _, stage_fn in STAGES:
        scratch_dir = ScratchDirectory(spark)
        transform = partial(mix, targets=targets) if stage_fn is mix else stage_fn
        docs = stage(transform(spark, docs, sf_dir), scratch_dir)
        if previous_dir:
            previous_dir.release()
        previous_dir = scratch_dir
    return docs
