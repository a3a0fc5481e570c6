"""Tokenization with a ``tokenizers`` vocabulary file. Token ids are packed as little-endian uint32."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halfstar.llm.batches import chunk_by_weight

ID_BYTES = 4
CHARACTERS_AT_ONCE = 1 << 22
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED_WORD = 64
LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
CLOSING_MARKS = ".,;:!?"
PLAIN_WORD = f"^[{LATIN_LETTERS}]+[{CLOSING_MARKS}]?$"


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a tokenizer file readable by every executor, and the end-of-document token id.

    Set ``by_word`` for a tokenizer that ignores case, splits off punctuation and emits no whitespace tokens. It
    encodes a text as the concatenation of its words' ids, so each worker encodes a word once and caches the result.
    """

    path: str
    end_id: int = 0
    by_word: bool = False

    @classmethod
    def word_bpe(cls, folder: str | None = None) -> TokenizerConfig:
        """Return the config for the 49k word-level BPE in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
            by_word=True,
        )


def pack_token_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32."""
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_rows(
    rows: Iterable[tuple], get_text: Callable[[tuple], str], vocabulary: TokenizerConfig
) -> Iterator[tuple]:
    """Yield each row with the packed token ids of its text. No special tokens are added."""
    rows_with_text = ((row, get_text(row)) for row in rows)
    for batch in chunk_by_weight(
        rows_with_text,
        CHARACTERS_AT_ONCE,
        lambda item: len(item[1]) + LONGEST_REMEMBERED_WORD,
    ):
        yield from zip(
            (row for row, _ in batch), encoder(vocabulary)([text for _, text in batch])
        )
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def encoder(vocabulary: TokenizerConfig) -> Callable[[Sequence[str]], list[bytes]]:
    """Return a function that encodes texts as packed token ids. The tokenizer is loaded once per worker."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> list[bytes]:
        return [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]

    if not vocabulary.by_word:
        return encode
    word_encoder = _CachingWordEncoder(tokenizer, lambda word: encode([word])[0])
    probes = [
        f" {letter}a{letter}{letter}{mark}\n{letter}"
        for letter in LATIN_LETTERS
        for mark in CLOSING_MARKS
    ]
    if word_encoder(probes) != encode(probes):
        raise ValueError(f"{vocabulary.path} cannot be applied word by word")
    return word_encoder


class _CachingWordEncoder:
    """Splits texts into words with Arrow, and calls the tokenizer only on cache misses.

    A plain word (Latin letters with an optional trailing punctuation mark) is cached in lowercase without the mark.
    It is passed directly to the tokenizer's model, which takes a third of the time of the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[str], bytes]):
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        char_map = {
            ord(letter): "".join(part for part, _ in pre_tokenize(letter))
            for letter in LATIN_LETTERS
        }
        self._stems = _WordTokenCache(
            lambda stem: pack_token_ids(
                [token.id for token in tokenize(stem.translate(char_map))]
            )
        )
        self._others = _WordTokenCache(encode)

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(words, PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.utf8_rtrim(words, CLOSING_MARKS)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, LATIN_LETTERS), words)
        separator = pa.scalar(b"", pa.large_binary())
        ids = pc.binary_join_element_wise(
            self._stems.ids_of(stems), self._others.ids_of(remainders), separator
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ids.take(dict_encoded.indices)
            ),
            separator,
        ).to_pylist()


class _WordTokenCache(dict):
    """A cache of packed token ids by word. When full it evicts the newest entries, since frequent words are seen early."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def ids_of(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return pa.array(
            list(map(self.__getitem__, distinct_words)), pa.large_binary()
        ).take(dict_encoded.indices)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            for _ in range(REMEMBERED_WORDS // 4):
                self.popitem()
        ids = self._encode(word)
        if len(word) <= LONGEST_REMEMBERED_WORD:
            self[word] = ids
        return ids
