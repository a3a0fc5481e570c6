"""Collocation mining: find phrases that occur often relative to the frequency of their parts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.corpus import DocumentFields
from halfstar.llm.phrase_counts import PhraseCounts, CountingConfig, count_phrases
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.runtime.materialize import carry_over
from halfstar.runtime.session import get_shuffle_partitions

# The score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000
MERGE_FAN_IN = 256


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases, and the percentage of a phrase's count at which a longer phrase subsumes it."""

    min_count: int = 30
    max_words: int = 4
    absorbed_at: int = 80


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    lang_col: str = "lang",
    fields: DocumentFields = DocumentFields(),
    workspace: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Score the frequent phrases of each language, using exact counts over the full text of every document.

    Texts are lowercased (ASCII only), split into segments at ``.,;:!?`` and newlines, and into words at spaces and
    tabs. Occurrences may overlap but never cross a segment boundary. See ``score_phrases`` for the output columns.

    A null language becomes ``und``, null or empty texts have no words, and duplicate rows are all counted. Ids and
    other columns are ignored, and empty input returns no rows. A very long text takes linear time and roughly ten
    times its size in memory.
    """
    counts = count_phrases(
        docs, config.min_count, config.max_words, lang_col, fields, workspace
    )
    return score_phrases(counts, config.absorbed_at)


def score_phrases(
    counts: PhraseCounts, subsumption_pct: int = CollocationConfig.absorbed_at
) -> DataFrame:
    """Return ``lang``, ``phrase``, its count ``a``, ``l``, ``r``, the language's word count ``n``, and ``score``.

    Each split of a phrase gives a prefix and a suffix with counts ``l`` and ``r``, and is scored by the Dice
    coefficient ``2a / (l + r)`` in millionths, using exact floor division. A phrase takes its lowest-scoring split,
    with ties going to the first. It is dropped if it is contained in a longer frequent phrase that has at least
    ``subsumption_pct`` percent of its count.
    """
    phrases_df = counts.phrases.frame
    lengths_df = phrases_df.where("size(ids) > 2").selectExpr(
        "*", "explode(sequence(2, size(ids) - 1)) AS length"
    )
    subphrases_df = lengths_df.selectExpr(
        "*", "explode(sequence(1, size(ids) - length + 1)) AS start"
    )
    superphrase_counts_df = subphrases_df.groupBy(
        *aliased_exprs(ids="slice(ids, start, length)")
    ).agg(*aliased_exprs(host="max(f)"))
    not_subsumed = f"host IS NULL OR 100 * {_to_decimal_sql('host')} < {int(subsumption_pct)} * {_to_decimal_sql('f')}"
    candidates = carry_over(
        phrases_df.join(superphrase_counts_df, "ids", "left")
        .where(not_subsumed)
        .selectExpr("ids", "f AS a")
    )

    # Stack the join keys so that one join fetches the k-th word and the prefix and suffix counts of the split after it.
    join_keys_sql = "stack(3, 'word', slice(ids, k, 1), 'l', slice(ids, 1, k), 'r', slice(ids, k + 1, size(ids)))"
    positions_df = candidates.frame.selectExpr(
        "*", "explode(sequence(1, size(ids))) AS k"
    )
    join_keys_df = positions_df.selectExpr("*", f"{join_keys_sql} AS (need, part)")
    words_df = counts.words.frame.selectExpr("array(id) AS part", "f", "lang", "word")
    ngram_counts = carry_over(
        words_df.unionByName(
            phrases_df.withColumnRenamed("ids", "part"), allowMissingColumns=True
        )
    )
    joined_df = lookup(
        join_keys_df.where("need = 'word' OR k < size(ids)"),
        ngram_counts,
        "part",
        "inner",
    )

    def collect_ordered_sql(key_type: str, value_col: str) -> str:
        return f"sort_array(collect_list(struct(k, {value_col})) FILTER (WHERE need = '{key_type}')).{value_col}"

    agg_exprs = aliased_exprs(
        lang="max(lang)",
        words=collect_ordered_sql("word", "word"),
        ls=collect_ordered_sql("l", "f"),
        rs=collect_ordered_sql("r", "f"),
    )
    dice_sql = (
        f"{2 * MAX_SCORE} * {_to_decimal_sql('a')} div ({_to_decimal_sql('l')} + rs[k])"
    )
    min_split_exprs = aliased_exprs(
        cut=f"array_min(transform(ls, (l, k) -> struct({dice_sql} AS score, k AS k, l AS l, rs[k] AS r)))"
    )
    splits_df = (
        joined_df.groupBy("ids", "a").agg(*agg_exprs).select("*", *min_split_exprs)
    )
    columns = (
        "lang",
        "array_join(words, ' ') AS phrase",
        "a",
        "cut.l",
        "cut.r",
        "cut.score",
    )
    scored = carry_over(splits_df.selectExpr(*columns), candidates, ngram_counts)
    return lookup(scored.frame, counts.totals, "lang").select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


def select_top_collocations(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, descending count and ascending byte order. Each language is salted into
    one bucket per shuffle partition, and the per-bucket results are merged in a tree reduction, so no task has to sort
    all of a language's phrases.
    """
    sort_keys = [desc("score"), desc("a"), "phrase"]
    n_buckets = get_shuffle_partitions(scored_df.sparkSession)
    top_df = scored_df.withColumn("share", pmod(xxhash64("phrase"), lit(n_buckets)))
    while n_buckets > 1:
        n_buckets = -(-n_buckets // MERGE_FAN_IN)
        top_df = top_k_per_group(top_df, ["lang", "share"], sort_keys, k).withColumn(
            "share", col("share") % n_buckets
        )
    top_df = top_k_per_group(top_df, ["lang"], sort_keys, k)
    return top_df.select(
        "lang", col("place").cast("long").alias("rank"), *scored_df.drop("lang").columns
    )


def _to_decimal_sql(count: str) -> str:
    """Return SQL that casts a count to decimal, to avoid overflow when it is multiplied."""
    return f"CAST({count} AS decimal(20, 0))"
