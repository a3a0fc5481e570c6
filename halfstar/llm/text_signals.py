"""Document-level text statistics, computed with built-in functions only and without a shuffle."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import DataFrame

from halfstar.functions.columns import aliased_exprs

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_CHARS = '.!?:"”»。'
WINDOW_WORDS = 3
# A Spark string has fewer than 2**30 words, so a word position and 34 hash bits fit in one long.
POSITION_BITS = 30


def with_text_signals(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the following counts, all of type long.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in a trigram that occurs more than
    once), ``n_distinct_words``, ``n_letters``, ``n_capitals``, ``n_letterless_words``, ``n_short_words`` (one to
    three letters, typical of function words), ``n_mark_runs`` (punctuation runs such as ``!!``) and
    ``n_closed_lines`` (lines ending in terminal punctuation). Words are separated by ASCII whitespace.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    has_rare_whitespace = " OR ".join(
        f"contains(text, chr({code}))" for code in b"\t\v\f\r"
    )
    ends_sentence = " OR ".join(
        f"endswith(line, '{char}')" for char in SENTENCE_END_CHARS
    )
    tokenized_df = _add_columns_sequentially(
        texts,
        all_lines=r"split(text, '\n')",
        lines=r"filter(all_lines, line -> left(line, 1) > ' ' OR line RLIKE r'\S')",
        fields=rf"split(if({has_rare_whitespace}, regexp_replace(text, r'\s', ' '), array_join(all_lines, ' ')), ' ')",
        words="array_remove(fields, '')",
        # Most text is lowercase ASCII, so strip it first to shrink the input of the regexes for other characters.
        unusual=f"regexp_replace(text, '[{ascii_lowercase} ]+', ' ')",
    )
    count_exprs = dict(
        n_words="size(words)",
        word_chars="char_length(text) - size(fields) + 1",
        n_symbols=f"regexp_count(unusual, r'{SYMBOL_PATTERN}')",
        n_lines="size(lines)",
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_repeat_words=(
            f"aggregate(transform(repeats, (place, i) -> least(get(repeats, i + 1) - place, {WINDOW_WORDS})),"
            " 0, (total, covered) -> total + covered)"
        ),
        n_distinct_words="size(array_distinct(words))",
        n_other_chars=r"regexp_count(unusual, r'[^\s\p{L}\p{M}]')",
        n_capitals=r"regexp_count(unusual, r'\p{Lu}')",
        n_letterless_words=r"size(filter(words, word -> (word < 'a' OR word > 'z') AND word NOT RLIKE r'\p{L}'))",
        n_short_words=r"size(filter(words, word -> char_length(word) <= 3 AND word NOT RLIKE r'\P{L}'))",
        n_mark_runs=r"regexp_count(unusual, r'[!?#*$%&|~=]{2,}+')",
        n_closed_lines=rf"size(filter(transform(lines, line -> btrim(line, ' \t\r')), line -> {ends_sentence}))",
    )
    counts_df = _with_repeated_ngrams(tokenized_df).select(
        *passthrough_cols,
        *aliased_exprs(**{name: f"bigint({sql})" for name, sql in count_exprs.items()}),
    )
    return counts_df.select(
        "*", *aliased_exprs(n_letters="word_chars - n_other_chars")
    ).drop("n_other_chars")


def _with_repeated_ngrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the sorted positions in ``words`` of all n-grams that occur more than once.

    A cheap sort by hash finds the few candidate duplicates. Sorting the candidates by their words
    then rules out hash collisions.
    """
    ngram_words = ", ".join(
        f"words[place + {offset}]" for offset in range(WINDOW_WORDS)
    )
    n_windows = f"greatest(size(words) - {WINDOW_WORDS - 1}, 0)"
    hashes = f"slice(words, 1, {n_windows})"
    for start in range(2, WINDOW_WORDS + 1):
        hashes = f"zip_with({hashes}, slice(words, {start}, {n_windows}), (start, word) -> xxhash64(start, word))"
    same_hash = f"shiftright(keys[i - 1] ^ keys[i], {POSITION_BITS}) = 0"
    pair_positions = ", ".join(
        f"int(keys[{index}] & {2**POSITION_BITS - 1})" for index in ("i - 1", "i")
    )
    same_words = " OR ".join(
        f"one.phrase = get(suspects, i {sign} 1).phrase" for sign in "-+"
    )
    return _add_columns_sequentially(
        df,
        keys=f"sort_array(transform({hashes}, (one, i) -> shiftleft(one, {POSITION_BITS}) | i))",
        pairs=f"if(size(keys) > 1, filter(sequence(1, size(keys) - 1), i -> {same_hash}), array())",
        twinned=f"array_distinct(flatten(transform(pairs, i -> array({pair_positions}))))",
        suspects=f"sort_array(transform(twinned, place -> struct(concat_ws(' ', {ngram_words}) AS phrase, place AS at)))",
        repeats=f"sort_array(filter(suspects, (one, i) -> {same_words}).at)",
    )


def _add_columns_sequentially(df: DataFrame, **exprs: str) -> DataFrame:
    """Add each column in its own projection, so it is evaluated once rather than per array element of a later column."""
    for expr in aliased_exprs(**exprs):
        df = df.select("*", expr)
    return df
