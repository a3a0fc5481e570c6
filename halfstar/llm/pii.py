"""Detect and redact PII, learning from the corpus which contexts identifiers appear in.

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. A context pattern is trusted
if most of its slot fillers are known PII, and the other values in that slot are then labeled as PII too.
This is the bootstrapping method of Agichtein and Gravano, "Snowball" (2000), run on a pattern-instance graph in Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit, xxhash64

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import in_small_batches, map_rows
from halfstar.llm.corpus import DOCUMENT_KEY, DocumentFields, unpack_row
from halfstar.llm.pii_mentions import (
    BASE_KINDS,
    DISCOVERED_KIND,
    MIN_NUMBER_DIGITS,
    build_context_patterns,
    tokenize_context,
    mentions,
    find_plain_tokens,
)
from halfstar.llm.pii_patterns import compute_slot_purities
from halfstar.llm.splices import splice_spans
from halfstar.operators.joins import HotKeyDetector, lookup
from halfstar.runtime.materialize import (
    MaterializedTable,
    carry_over,
    materialize,
    stage,
)

PII_KINDS = (*BASE_KINDS, DISCOVERED_KIND)
MENTION_SCHEMA = "doc_id long, text_hash long, kind string, start int, end int, value string, patterns array<string>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns and accepting values. Bootstrapping runs until a generation adds no values.

    A pattern's confidence is the lower of two scores: the total confidence of its distinct values divided by their
    count plus one, and the mean confidence of all its slot fillers in the corpus. Its support is the number of known
    values. A value is discovered once at least ``min_share`` of its distinct contexts match a trusted pattern, and
    takes the highest confidence among those patterns; seeds have confidence 1. A discovered value shorter than
    ``min_length`` characters may be an ordinary word elsewhere, so it is reported only in trusted contexts. Plain
    numbers need at least ``min_number_digits`` digits. ``generations`` is an optional safety limit: discovering a
    value more than that many steps from a seed raises an error.
    """

    min_confidence: float = 0.6
    min_support: int = 3
    generations: int | None = None
    min_share: float = 0.25
    min_length: int = 6
    min_number_digits: int = MIN_NUMBER_DIGITS


@dataclass(frozen=True)
class PiiFindings:
    """``mentions`` has ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``confidence`` and ``generation``
    (0 for a seed). ``patterns`` has each trusted ``pattern`` with its ``confidence`` and ``support``.
    """

    mentions: DataFrame
    patterns: DataFrame


@in_small_batches
def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
    fields: DocumentFields = DocumentFields(),
) -> PiiFindings:
    """Find all base entities and the identifiers bootstrapped from them. ``seeds`` adds known PII in column ``value``.

    Offsets are in code points, with an exclusive end. Each value counts once per pattern, so duplicate documents add
    no support. Unless it is short, a discovered value is reported wherever it occurs, regardless of context.
    Each text is scanned twice in linear time, and even a very long text is held in memory as a list of words.

    A token consists of groups of ASCII letters and digits, joined by one of ``._/-`` or by a space between digits.
    Patterns can discover long numbers and tokens that mix letters and digits. A seed can be any token.
    """
    if settings.generations is not None and settings.generations < 1:
        raise ValueError("bootstrapping needs at least one generation")
    instance_cols = aliased_exprs(instance="xxhash64(lower(value))")
    min_digits = settings.min_number_digits
    texts = fields.select(docs)
    candidates = map_rows(
        texts, _extract_mention_rows, MENTION_SCHEMA, min_number_digits=min_digits
    ).select("*", *instance_cols)
    if seeds is not None:
        plain_tokens = map_rows(
            texts,
            _extract_plain_token_rows,
            MENTION_SCHEMA,
            min_number_digits=min_digits,
        ).select("*", *instance_cols)
        user_seeds = materialize(seeds.select(*instance_cols).distinct())
        candidates = candidates.union(
            lookup(plain_tokens, user_seeds, "instance", "left_semi")
        )
    candidate_mentions = stage(candidates.drop("value"))
    seed_instances = candidate_mentions.where(col("kind") != DISCOVERED_KIND).select(
        "instance"
    )
    seed_instances = (
        seed_instances
        if seeds is None
        else seed_instances.union(seeds.select(*instance_cols))
    )
    known_instances, trusted_patterns = _run_bootstrap(
        _build_pattern_graph(candidate_mentions, texts, settings),
        seed_instances,
        settings,
    )

    pii_mentions = lookup(
        candidate_mentions, known_instances, "instance", "inner"
    ).drop("instance")
    needs_context = expr(f"generation > 0 AND end - start < {settings.min_length}")
    short_mentions = pii_mentions.where(needs_context).withColumn(
        "pattern", explode("patterns")
    )
    confirmed_mentions = lookup(
        short_mentions, trusted_patterns, "pattern", "left_semi"
    ).drop("pattern")
    return PiiFindings(
        pii_mentions.where(~needs_context)
        .unionByName(confirmed_mentions)
        .drop("patterns")
        .distinct(),
        trusted_patterns.frame,
    )


def with_pii_spans(
    docs: DataFrame, findings: PiiFindings, fields: DocumentFields = DocumentFields()
) -> DataFrame:
    """Add or replace ``spans``, an array of ``(kind, start, end)`` sorted in ``PII_KINDS`` order, then by start.

    Null or empty text has no spans, null ids and duplicate rows get no special handling, and empty input
    gives empty output. Spans of different kinds may overlap.
    """
    kind_order_expr = f"array_position(array({', '.join(map(repr, PII_KINDS))}), kind)"
    sorted_spans_expr = f"sort_array(collect_list(struct({kind_order_expr} AS place, struct(kind, start, end) AS span))).span"
    spans_by_doc = findings.mentions.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(spans=sorted_spans_expr)
    )
    joined = fields.join(docs, materialize(spans_by_doc), "left")
    return unpack_row(
        joined.withColumn("spans", expr("coalesce(spans, array())")), "spans"
    )


def redact(
    docs: DataFrame, findings: PiiFindings, fields: DocumentFields = DocumentFields()
) -> DataFrame:
    """Replace each span in the text column with a placeholder such as ``[EMAIL]``. Nested spans get no placeholder.

    Other columns and texts without findings, including null texts, are unchanged.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", desc("end"), "kind")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outer_spans = findings.mentions.withColumn(
        "reach", coalesce(max_previous_end, lit(0))
    ).where("end > reach")
    replacement_aggs = aliased_exprs(
        cuts="sort_array(collect_list(struct(start, end, '[' || upper(kind) || ']' AS insert)))"
    )
    joined = fields.join(
        docs,
        materialize(outer_spans.groupBy(*DOCUMENT_KEY).agg(*replacement_aggs)),
        "left",
    )
    redacted_text = splice_spans(joined, col("row").getField(fields.text), "cuts")
    return unpack_row(
        joined.select(
            col("row").withField(f"`{fields.text}`", redacted_text).alias("row")
        )
    )


def _extract_mention_rows(
    texts: Iterable[tuple], min_number_digits: int
) -> Iterator[tuple]:
    for doc_id, text_hash, text in texts:
        if mention_spans := mentions(text, min_number_digits):
            tokens, token_ranges = tokenize_context(text, mention_spans)
            for (kind, start, end), token_range in zip(mention_spans, token_ranges):
                yield doc_id, text_hash, kind, start, end, text[
                    start:end
                ], build_context_patterns(tokens, *token_range)


def _extract_plain_token_rows(
    texts: Iterable[tuple], min_number_digits: int
) -> Iterator[tuple]:
    """Yield plain tokens without patterns: only seed matches are kept, which would inflate pattern confidence."""
    for doc_id, text_hash, text in texts:
        for kind, start, end in find_plain_tokens(text, min_number_digits):
            yield doc_id, text_hash, kind, start, end, text[start:end], []


def _build_pattern_graph(
    candidate_mentions: DataFrame, texts: DataFrame, settings: BootstrapConfig
) -> MaterializedTable:
    """Build one edge per ``instance``, ``context`` and ``pattern``, keeping only patterns that could become trusted."""
    occurrences = candidate_mentions.select(
        "instance", xxhash64("patterns").alias("context"), "patterns"
    )
    context_counts = carry_over(
        occurrences.groupBy("instance").agg(
            *aliased_exprs(n_contexts="count(DISTINCT context)")
        )
    )
    exploded = occurrences.withColumn("pattern", explode("patterns"))
    edges = carry_over(exploded.groupBy("pattern", "instance", "context").count())
    pattern_stats = edges.frame.groupBy("pattern").agg(
        *aliased_exprs(n_mentions="sum(count)", n_values="count(DISTINCT instance)")
    )
    purities = compute_slot_purities(
        pattern_stats.where(col("n_values") >= settings.min_support),
        texts,
        settings.min_number_digits,
    )
    candidate_patterns = purities.view(
        purities.frame.where(col("purity") >= settings.min_confidence)
    )
    candidate_edges = lookup(edges.frame, candidate_patterns, "pattern", "inner")
    return carry_over(
        lookup(candidate_edges, context_counts, "instance"),
        context_counts,
        edges,
        purities,
    )


def _run_bootstrap(
    graph: MaterializedTable, seeds: DataFrame, settings: BootstrapConfig
) -> tuple[MaterializedTable, MaterializedTable]:
    """Alternately score patterns and instances until convergence. Return the known instances and trusted patterns."""
    pair_counts = carry_over(
        graph.frame.groupBy("pattern", "purity", "instance").agg(
            *aliased_exprs(n="sum(count)")
        )
    )
    pair_hot_keys = HotKeyDetector(pair_counts.frame)
    edge_hot_keys = HotKeyDetector(graph.frame)
    known_instances = carry_over(
        seeds.distinct().select(
            "instance", *aliased_exprs(confidence="1D", generation="0")
        )
    )
    value_score_expr = "sum(confidence) / (count(1) + 1)"
    occurrence_score_expr = "max(purity) * sum(n * confidence) / sum(n)"
    pattern_aggs = aliased_exprs(
        confidence=f"least(double({value_score_expr}), {occurrence_score_expr})",
        support="count(confidence)",
    )
    # Sum as decimal so that confidence does not depend on row order.
    decimal_exprs = ("instance", "CAST(confidence AS decimal(10, 9)) AS confidence")
    is_trusted = (col("confidence") >= settings.min_confidence) & (
        col("support") >= settings.min_support
    )
    instance_aggs = dict(
        confidence="max(confidence)", share="count(DISTINCT context) / max(n_contexts)"
    )
    for generation in count(1):
        scored_patterns = (
            lookup(
                pair_counts.frame,
                known_instances.select(*decimal_exprs),
                "instance",
                hot=pair_hot_keys,
            )
            .groupBy("pattern")
            .agg(*pattern_aggs)
        )
        trusted_patterns = materialize(scored_patterns.where(is_trusted))
        matches_by_instance = lookup(
            graph.frame, trusted_patterns, "pattern", "inner", hot=edge_hot_keys
        ).groupBy("instance")
        accepted_instances = matches_by_instance.agg(
            *aliased_exprs(**instance_aggs, generation=str(generation))
        ).where(f"share >= {settings.min_share}")
        new_instances = accepted_instances.drop("share").join(
            known_instances.frame, "instance", "left_anti"
        )
        previous_instances = known_instances
        known_instances = carry_over(
            known_instances.frame.unionByName(new_instances), known_instances
        )
        if known_instances.rows == previous_instances.rows:
            break
        if settings.generations is not None and generation > settings.generations:
            raise RuntimeError(
                f"identifiers are still being discovered after {settings.generations} generations"
            )
    graph.release()
    pair_counts.release()
    return known_instances, trusted_patterns
