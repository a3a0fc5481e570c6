"""Detect licences by ordered signature rules, with built-in functions only."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.llm.corpus import DOCUMENT_KEY, DocumentFields
from halfstar.llm.license_rules import MAX_MATCH_LENGTH, SIGNATURES, Signature

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENT_COLUMNS = (*DOCUMENT_KEY, "n_words")


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Label every whole text with the licences it names or quotes.

    A signature is run only on texts that hold its keywords. A detection is suppressed if it lies inside a longer one,
    or overlaps one of an earlier signature without containing it. The labels of base signatures always stay.

    Returns a row per input row: ``doc_id``, ``n_words``; ``n_base``, the places of base phrases, with the least and
    greatest as ``first_word`` and ``last_word`` (from 0, else null); the sorted, distinct ``base_labels`` and
    ``labels``; the unsuppressed ``detections`` as ``(start, end, label)`` in words; and ``score``, their highest
    confidence, or 0. A null or empty text has no words, a null id is passed on, repeated rows get the same result,
    an empty table gives no rows, and other columns are ignored. A very long text is held as an array of its words, and
    is searched once per signature whose keywords it has.
    """
    hits = _find_matches(_prefilter_by_keywords(fields.select(docs), signatures))
    # Repeated rows are folded here, before any shuffle of their hits, and restored at the end.
    folded = (
        hits.groupBy(*DOCUMENT_COLUMNS, "hit")
        .agg(*aliased_exprs(copies="count(1)"))
        .select(*DOCUMENT_COLUMNS, "copies", "hit.*")
    )
    of_rule = Window.partitionBy(*DOCUMENT_COLUMNS, "priority").orderBy("number")
    located = folded.repartition(*DOCUMENT_COLUMNS).withColumn(
        "end", F.sum(col("skipped") + col("matched")).over(of_rule)
    )
    summary = aliased_exprs(
        copies="max(copies)",
        n_base="count_if(base)",
        first_word="min(start) FILTER (WHERE base)",
        last_word="max(start) FILTER (WHERE base)",
        base_labels="sort_array(collect_set(label) FILTER (WHERE base))",
        labels="sort_array(collect_set(label) FILTER (WHERE base OR stands))",
        detections="sort_array(collect_list(struct(start, end, label)) FILTER (WHERE stands))",
        score="coalesce(max(confidence) FILTER (WHERE base OR stands), 0D)",
    )
    judged = _with_suppression(located.withColumn("start", col("end") - col("matched")))
    restored = (
        judged.groupBy(*DOCUMENT_COLUMNS)
        .agg(*summary)
        .withColumn("copy", expr("explode(sequence(1L, copies))"))
    )
    return restored.drop("text_hash", "copies", "copy")


def _prefilter_by_keywords(
    texts: DataFrame, signatures: Sequence[Signature]
) -> DataFrame:
    """Add the ``rules`` whose keywords a text holds and, if there are any, its words in the form that they match.

    The keywords are sought in the quicker Unicode lower case, which splits words alike and can only find more.
    """
    keywords = sorted(
        {
            word
            for signature in signatures
            for choice in signature.keywords
            for word in choice
        }
    )
    rules = ", ".join(
        _signature_sql(priority, signature)
        for priority, signature in enumerate(signatures)
    )
    gate = "rule -> forall(rule.keywords, choice -> arrays_overlap(choice, seen))"
    exact_words = f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), r'{WORD_PATTERN}', 0)"
    return (
        texts.select(
            "*",
            *aliased_exprs(
                words=f"regexp_extract_all(lower(text), r'{WORD_PATTERN}', 0)"
            ),
        )
        .select(
            "*",
            *aliased_exprs(
                n_words="bigint(size(words))",
                seen=f"array_intersect(words, {_string_array_sql(keywords)})",
            ),
        )
        .select(
            "*",
            *aliased_exprs(
                rules=f"if(size(seen) > 0, filter(array({rules}), {gate}), array())"
            ),
        )
        .select(
            *DOCUMENT_COLUMNS,
            "rules",
            *aliased_exprs(
                spaced=f"if(size(rules) > 0, ' ' || array_join({exact_words}, ' '), '')"
            ),
        )
    )


def _find_matches(gated: DataFrame) -> DataFrame:
    """A row per match, with the words skipped since the rule's last match; a text without one keeps a null ``hit``."""

    def words_in(text: str) -> str:
        return f"octet_length({text}) - octet_length(replace({text}, ' ', ''))"

    pairs = "arrays_zip(split(spaced, rule.pattern), regexp_extract_all(spaced, rule.pattern, 0))"
    hit = (
        f"struct(rule.priority, rule.label, rule.confidence, rule.base, number, {words_in('pair.`0`')} AS skipped,"
        f" {words_in('pair.`1`')} AS matched)"
    )
    of_rule = f"transform(filter({pairs}, pair -> pair.`1` IS NOT NULL), (pair, number) -> {hit})"
    return gated.select(
        *DOCUMENT_COLUMNS,
        *aliased_exprs(
            hit=f"explode_outer(flatten(transform(rules, rule -> {of_rule})))"
        ),
    )


def _with_suppression(hits: DataFrame) -> DataFrame:
    """Add whether each detection ``stands``. It is compared only with those that start near enough to overlap it."""
    nearby = (
        Window.partitionBy(*DOCUMENT_COLUMNS)
        .orderBy("start")
        .rangeBetween(-MAX_MATCH_LENGTH, MAX_MATCH_LENGTH)
    )
    beats = """
        CASE WHEN rival.end <= start OR rival.start >= `end` THEN false
             WHEN rival.start = start AND rival.end = `end` THEN rival.priority < priority
             WHEN rival.start <= start AND rival.end >= `end` THEN true
             WHEN rival.start >= start AND rival.end <= `end` THEN false
             ELSE rival.priority < priority END"""
    compared = hits.withColumn(
        "rivals", collect_list(struct("start", "end", "priority")).over(nearby)
    )
    return compared.select(
        "*",
        *aliased_exprs(
            stands=f"label IS NOT NULL AND NOT exists(rivals, rival -> {beats})"
        ),
    )


def _signature_sql(priority: int, signature: Signature) -> str:
    values = dict(
        priority=priority,
        label=_string_literal_sql(signature.label),
        keywords=f"array({', '.join(map(_string_array_sql, signature.keywords))})",
        pattern=_string_literal_sql(f" (?:{signature.pattern})(?![^ ])"),
        confidence=double_sql(signature.confidence),
        base=signature.base,
    )
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in values.items())})"
    )


def _string_array_sql(texts: Iterable[str]) -> str:
    return f"array({', '.join(map(_string_literal_sql, texts))})"


def _string_literal_sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
