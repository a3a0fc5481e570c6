"""Compute exact per-language counts of all frequent words and phrases in a corpus.

Words are counted with a regular aggregation. Each task then counts the phrases of its texts in a HAT-trie of word ids,
spilling subtrees as sorted runs whenever the trie is full. The runs are shuffled by prefix and merged within each
partition. The prefix length equals the shortest phrase length of the pass, which avoids skew: phrases that start with
a very common word or bigram are spread across all partitions.

A phrase cannot be more frequent than its subphrases (the Apriori property). The first pass therefore counts bigrams of
frequent words, and the second counts longer phrases made up of frequent bigrams.

Word ids are hashes, so executors need no dictionary. The word counts are used to verify that no id that could reach
the threshold has a hash collision; if one does, all words are rehashed with a new salt.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, repeat
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    translate,
)
from xxhash import xxh64_intdigest

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import (
    chunk_by_weight,
    in_small_batches,
    map_rows,
    find_run_starts,
)
from halfstar.llm.corpus import DocumentFields, column
from halfstar.llm.hat_trie import MAX_CONTAINER_KEYS, HatTrie, merge_runs, sum_by_prefix
from halfstar.llm.sieve import MAX_BYTES, BitmapFilter, hash_columns
from halfstar.runtime.materialize import MaterializedTable, carry_over
from halfstar.runtime.session import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
# Both separate words; BREAKS also end a segment. Phrases never cross segment boundaries.
SPACES, BREAKS = " \t", ".,;:!?\n\v\f\r"
# Sentinel id that separates segments and pads short keys.
END = 0
SPARK_HASH_SEED = 42
NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + SPACES + BREAKS).encode(),
    (ascii_lowercase + " " * len(SPACES) + "\n" * len(BREAKS)).encode(),
)
TEXT_BATCH_BYTES = 2 << 20
RUN_BUFFER_BYTES = 32 << 20
KEY_BATCH_SIZE = 1 << 19
RECORDS_PER_ROW = 256


@dataclass(frozen=True)
class CountingConfig:
    """Tuning parameters that affect performance but never the resulting counts."""

    trie_keys: int = 1 << 20
    container_keys: int = MAX_CONTAINER_KEYS
    partition_words: int = 1 << 20
    sieve_bytes: int = MAX_BYTES
    id_bits: int = 63


@dataclass(frozen=True)
class PhraseCounts:
    """Result of ``count_phrases``. ``totals`` has the total word count ``n`` per ``lang``. ``words`` has ``id``,
    ``lang``, ``word`` and frequency ``f`` per frequent word. ``phrases`` has ``ids`` and ``f`` per frequent phrase.
    """

    totals: MaterializedTable
    words: MaterializedTable
    phrases: MaterializedTable


@in_small_batches
def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    lang: str = "lang",
    fields: DocumentFields = DocumentFields(),
    workspace: CountingConfig = CountingConfig(),
) -> PhraseCounts:
    """Count the words and phrases (up to ``max_words`` words long) that occur at least ``min_count`` times."""
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase needs at least two words and one occurrence")
    lang_col = coalesce(column(lang).cast("string"), lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = fields.select(docs, lang_col).select("lang", "text")
    word_col = explode(
        regexp_extract_all("text", lit(f"[^{SPACES}{BREAKS}]+"), 0)
    ).alias("word")
    raw_word_counts = carry_over(
        texts.select("lang", word_col).groupBy("lang", "word").count()
    )
    totals = carry_over(
        raw_word_counts.frame.groupBy("lang").agg(*aliased_exprs(n="sum(count)")),
        n="coalesce(sum(n), 0)",
    )
    hasher, words = _find_frequent_words(
        raw_word_counts.frame, min_count, workspace.id_bits
    )
    raw_word_counts.release()

    n_partitions = max(
        totals.facts["n"] // workspace.partition_words,
        get_shuffle_partitions(docs.sparkSession),
    )

    def run_counting_pass(
        lengths: range, frequent_subphrases: MaterializedTable
    ) -> MaterializedTable:
        with BitmapFilter.of(
            frequent_subphrases, workspace.sieve_bytes
        ) as bitmap_filter:
            return carry_over(
                _CountingPass(
                    hasher, lengths, bitmap_filter, n_partitions, min_count, workspace
                ).run(texts)
            )

    phrases = bigrams = run_counting_pass(range(2, 3), words.select("id AS digest"))
    if max_words > 2:
        longer_phrases = run_counting_pass(range(3, max_words + 1), bigrams)
        phrases = carry_over(
            bigrams.frame.union(longer_phrases.frame).drop("digest"),
            bigrams,
            longer_phrases,
        )
    return PhraseCounts(totals, words, phrases.select("ids", "f"))


@dataclass(frozen=True)
class _WordHasher:
    """Hashes a language and a word to an id, salted with ``draw``. Spark and Python compute identical ids."""

    draw: int
    bits: int

    def sql(self) -> str:
        hash_expr = f"xxhash64('{self.draw}', word) ^ {self.language_sql()}"
        return f"greatest(shiftrightunsigned({hash_expr}, {64 - self.bits}), 1)"

    def language_sql(self) -> str:
        return f"xxhash64(lang, 'language {self.draw}')"

    def of_texts(self, texts: list[tuple[int, bytes]]) -> np.ndarray:
        """Return the ids of all words in the (language hash, text) pairs, with ``END`` after each segment."""
        normalized = [
            text.translate(NORMALIZATION_TABLE).replace(b"\n", b" \n ") + b" \n"
            for _, text in texts
        ]
        tokenized = pc.split_pattern(pa.array(normalized, pa.large_binary()), " ")
        encoded = tokenized.flatten().dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        codes = encoded.indices.to_numpy()
        seed = xxh64_intdigest(str(self.draw).encode(), SPARK_HASH_SEED)
        word_hashes = np.fromiter(
            map(xxh64_intdigest, words, repeat(seed)), np.uint64, len(words)
        )
        lang_hashes = np.array([lang_hash for lang_hash, _ in texts], np.int64).view(
            np.uint64
        )
        ids = np.maximum(
            (word_hashes[codes] ^ lang_hashes.repeat(np.diff(tokenized.offsets)))
            >> (64 - self.bits),
            1,
        )
        ids[codes == encoded.dictionary.index(b"\n").as_py()] = END
        return ids[codes != encoded.dictionary.index(b"").as_py()]


def _find_frequent_words(
    raw_word_counts: DataFrame, min_count: int, id_bits: int
) -> tuple[_WordHasher, MaterializedTable]:
    """Return the first hasher with no collisions on frequent ids, along with the frequent words."""
    lowercased = raw_word_counts.withColumn(
        "word", translate("word", ascii_uppercase, ascii_lowercase)
    )
    id_aggs = aliased_exprs(
        f="sum(count)",
        least="min(struct(lang, word))",
        greatest="max(struct(lang, word))",
    )
    for hasher in (_WordHasher(salt, id_bits) for salt in count()):
        frequent = (
            lowercased.groupBy(*aliased_exprs(id=hasher.sql()))
            .agg(*id_aggs)
            .where(col("f") >= min_count)
        )
        words = carry_over(frequent, shared="count_if(least != greatest)")
        if not words.facts["shared"]:
            return hasher, words.select("id", "least.lang", "least.word", "f")
        words.release()


@dataclass(frozen=True)
class _CountingPass:
    """Counts phrases of the given ``lengths``. ``sieve`` is a filter of the frequent phrases of ``lengths[0] - 1`` words."""

    ids: _WordHasher
    lengths: range
    sieve: BitmapFilter
    partitions: int
    min_count: int
    workspace: CountingConfig

    def run(self, texts: DataFrame) -> DataFrame:
        """Return the frequent phrases, with columns ``ids``, ``f`` and ``digest``."""
        encoded = texts.select(
            *aliased_exprs(language=self.ids.language_sql(), text="binary(text)")
        )
        runs = map_rows(encoded, self._spilled_runs, "part long, records binary")
        shuffled = runs.repartition("part").sortWithinPartitions("part")
        return map_rows(
            shuffled, self._merged_phrases, "ids array<long>, f long, digest long"
        )

    def _spilled_runs(self, texts: Iterable[tuple]) -> Iterator[tuple]:
        trie = HatTrie(self.lengths[-1], self.workspace.container_keys)
        key_batch_size = min(KEY_BATCH_SIZE, self.workspace.trie_keys)
        for batch in chunk_by_weight(
            texts, TEXT_BATCH_BYTES, lambda row: len(row[1]) + 64
        ):
            ids = np.pad(self.ids.of_texts(batch), (0, self.lengths[-1] - 1))
            for start in range(0, len(ids) - self.lengths[-1] + 1, key_batch_size):
                keys = self._keys(
                    ids[start : start + key_batch_size + self.lengths[-1] - 1]
                )
                trie.add(keys, np.ones(len(keys), np.uint64))
                if trie.size > self.workspace.trie_keys:
                    yield from self._by_partition(
                        trie.spill(keep=self.workspace.trie_keys // 4)
                    )
        yield from self._by_partition(trie.spill())

    def _keys(self, ids: np.ndarray) -> np.ndarray:
        """Return the longest candidate phrase starting at each position. Each key also counts toward its prefixes."""
        min_length = self.lengths[0]
        max_length = self.lengths[-1]
        subphrase_columns = sliding_window_view(ids, min_length - 1).T
        is_candidate = np.logical_and.reduce(
            [
                self.sieve.admits(hash_columns(subphrase_columns)),
                *(word_ids != END for word_ids in subphrase_columns),
            ]
        )
        positions = np.flatnonzero(
            (is_candidate[:-1] & is_candidate[1:])[: len(ids) - max_length + 1]
        )
        keys = sliding_window_view(ids, max_length)[positions]
        for length in self.lengths[1:]:
            keys[~is_candidate[positions + length - min_length + 1], length - 1 :] = END
        return keys

    def _by_partition(self, run: np.ndarray) -> Iterator[tuple]:
        """Hash-partition a sorted run by prefix, preserving the sort order within each partition."""
        partition_ids = hash_columns(run.T[: self.lengths[0]]) % self.partitions
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(self.partitions)), kind="stable"
        )
        partition_ids, run = partition_ids[order], run.take(order, axis=0)
        starts = find_run_starts(partition_ids, np.arange(len(run)) // RECORDS_PER_ROW)
        yield from zip(
            partition_ids[starts].tolist(),
            (records.tobytes() for records in np.split(run, starts[1:])),
        )

    def _merged_phrases(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        record_width = self.lengths[-1] + 1
        for _, runs in groupby(rows, itemgetter(0)):
            merged = np.empty((0, record_width), np.uint64)
            for batch in chunk_by_weight(
                map(itemgetter(1), runs), RUN_BUFFER_BYTES, len
            ):
                merged = merge_runs(
                    merged,
                    np.frombuffer(b"".join(batch), np.uint64).reshape(-1, record_width),
                )
            for length in reversed(self.lengths):
                merged = sum_by_prefix(merged, length)
                frequent = merged[
                    (merged[:, -1] >= self.min_count) & (merged[:, -2] != END)
                ]
                digests = hash_columns(frequent.T[:-1]).view(np.int64)
                yield from zip(
                    frequent[:, :-1].tolist(),
                    frequent[:, -1].tolist(),
                    digests.tolist(),
                )
