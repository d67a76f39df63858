"""Compute the exact token count of every text prefix by dynamic programming over BPE merges.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
that pair's text. A prefix therefore ends in the unique token that is compatible with the last token
of the prefix before it, and has one more token than that shorter prefix. Truncating the full text's
tokens would be incorrect: a truncated word is encoded differently, and a longer prefix can even
have fewer tokens.

All functions take a byte-level BPE definition from `read_tokenizer`. Counts exclude BOS and EOS
tokens, and a special token's string counts as one token. Rows are processed independently, so
duplicates and null IDs need no special handling. Extra columns are ignored, and null text is
treated as empty.
"""

import json
import re
from array import array
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    lit,
    make_valid_utf8,
    octet_length,
)
from tokenizers import Tokenizer

from rollbook.llm.arrays import lengths_to_offsets, mix, concat_ranges, stable_argsort
from rollbook.llm.chunks import (
    CHUNK_SLICE_BYTES,
    PLAIN_LETTERS,
    ChunkMapper,
    ChunkValues,
)
from rollbook.llm.steps import Columns
from rollbook.llm.texts import Texts, to_list_array, make_text_udf

_CACHED_STEPS = 660_000
_STEP_SLOTS = 2**21
# A prefix that ends inside one of these is pre-tokenized differently from the full text.
_CONTRACTIONS = ("'ll", "'re", "'ve")
_SPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")


def prefix_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return doc_id and `prefix_tokens`, whose element i counts tokens in the first i characters.

    Persist the result to answer token budget and truncation queries without the tokenizer.
    """
    counter = docs.sparkSession.sparkContext.broadcast(_PrefixCounter(tokenizer_json))

    def count_prefix_tokens(texts: Texts) -> Columns:
        counts, offsets = counter.value.tables(texts)
        return {"counts": to_list_array(offsets, counts)}

    counts_udf = make_text_udf(
        count_prefix_tokens, "counts array<int>", CHUNK_SLICE_BYTES
    )
    return docs.select(
        "doc_id", counts_udf(make_valid_utf8("text"))["counts"].alias("prefix_tokens")
    )


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens, over_limit and the longest prefix within `limit` tokens.

    The prefix is `fitting_text`, with `fitting_chars` characters and `fitting_tokens` tokens.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative.")
    counter = docs.sparkSession.sparkContext.broadcast(_PrefixCounter(tokenizer_json))

    def compute_token_stats(texts: Texts) -> Columns:
        counts, offsets = counter.value.tables(texts)
        within_limit = np.flatnonzero(counts <= limit)
        longest = within_limit[np.searchsorted(within_limit, offsets[1:]) - 1]
        totals = counts[offsets[1:] - 1]
        return {"all": totals, "chars": longest - offsets[:-1], "cut": counts[longest]}

    stats_udf = make_text_udf(
        compute_token_stats, "all long, chars int, cut long", CHUNK_SLICE_BYTES
    )
    return docs.select(
        "doc_id", "text", stats_udf(make_valid_utf8("text")).alias("found")
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        col("found.all").alias("n_tokens"),
        (col("found.all") > limit).alias("over_limit"),
        col("found.chars").alias("fitting_chars"),
        col("found.cut").alias("fitting_tokens"),
        left(coalesce("text", lit("")), "found.chars").alias("fitting_text"),
    )


class _PrefixCounter:
    """Counts prefix tokens, loading the tokenizer from its definition once per worker."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
        )
        is_plain = is_byte_level and not (
            config["normalizer"] or pre_tokenizer["add_prefix_space"]
        )
        if (
            not is_plain
            or config["model"]["type"] != "BPE"
            or config["model"]["ignore_merges"]
        ):
            raise ValueError("Prefix counts need a plain byte-level BPE tokenizer.")
        self._definition = tokenizer_json

    @cached_property
    def _chunker(self) -> ChunkMapper:
        tokenizer = Tokenizer.from_str(self._definition)
        chunk_counter = _ChunkPrefixCounter(tokenizer)
        return ChunkMapper(tokenizer, chunk_counter.steps, chunk_counter.steps_of_words)

    def tables(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for the prefixes of 0, 1, ... characters, and per-text offsets."""
        deltas, starts, sizes, _ = self._chunker.look_up(texts)
        deltas = deltas.take(concat_ranges(starts, sizes, np.int32))
        # Index p is the prefix ending at byte p, so a separator represents an empty prefix.
        counts = np.cumsum(
            np.insert(deltas, lengths_to_offsets(texts.lengths)[:-1], 0), dtype=np.int32
        )
        counts -= np.repeat(counts[texts.starts - 1], texts.lengths + 1)
        is_char_end = texts.character_starts()[1 : len(counts) + 1]
        offsets = np.append(0, texts.ends)
        return counts[is_char_end], offsets - np.searchsorted(
            np.flatnonzero(~is_char_end), offsets
        )


class _ChunkPrefixCounter:
    """Counts the tokens in each prefix of a chunk. Words and tokens use one character per byte.

    A transition depends only on the longest suffix of the word that is a prefix of some token. A
    state consists of that suffix and the last token at each position in it. Transitions between
    states are memoized.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        self._beginnings = {
            t[:size] for t in self._tokens for size in range(1, len(t) + 1)
        }
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(map(re.escape, special_tokens), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._letters = np.zeros(256, np.int64)
        for char in f" {PLAIN_LETTERS}":
            self._letters[list(char.encode())] = list(map(ord, self._split(char)[0][0]))
        self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[str, ...]] = [("",)]
        self._numbers = {self._states[0]: 0}
        self._last_lengths = [0]
        self._next: dict[int, int] = {}
        # Hash table of recent transitions for vectorized lookups: key, next state, token length.
        self._slots = np.zeros((_STEP_SLOTS, 3), np.int32)

    def steps_of_words(self, words: Texts) -> ChunkValues:
        """Compute the same deltas as `steps`, vectorized over a batch of plain words."""
        if len(self._next) > _CACHED_STEPS:
            self._forget()
        shortest_first = stable_argsort(words.lengths)
        positions = words.starts[shortest_first]
        states = np.zeros(len(words), np.int64)
        counts = np.zeros(len(words.data), np.int32)
        for num_finished in np.bincount(words.lengths)[:-1]:
            positions = positions[num_finished:]
            states = states[num_finished:]
            keys = states << 9 | self._letters.take(words.data.take(positions))
            slots = mix(keys).view(np.int64) & (_STEP_SLOTS - 1)
            entries = self._slots.take(slots, axis=0)
            misses = np.flatnonzero(entries[:, 0] != keys)
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            next_states = [
                self._next.get(k) or self._step(k >> 9, k & 511)
                for k in missing_keys.tolist()
            ]
            lengths = [self._last_lengths[state] for state in next_states]
            self._slots[slots[misses]] = entries[misses] = np.c_[
                missing_keys, next_states, lengths
            ][inverse]
            counts[positions] = counts.take(positions - entries[:, 2]) + 1
            positions = positions + 1
            states = entries[:, 1].astype(np.int64)
        return np.diff(counts), words.starts - 1, words.lengths

    def steps(self, chunk: str) -> bytes:
        """Return the token count delta for each byte of the chunk, as packed 32-bit integers."""
        if len(self._next) > _CACHED_STEPS:
            self._forget()
        *parts, remainder = self._special.split(chunk)
        counts = [0]
        for text, special_token in zip(parts[::2], parts[1::2]):
            special_start = len(counts) - 1 + len(text.encode())
            self._extend(counts, text + special_token)
            counts[-1] = counts[special_start] + 1
        self._extend(counts, remainder)
        return array("i", map(int.__sub__, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append a prefix token count for each byte of `text`, without special token handling."""
        byte_offset = len(counts) - 1
        for word, _ in self._split(text):
            self._extend_word(counts, word)
            if word in _CONTRACTIONS:
                counts[-2] = counts[-4] + 2
        char_offset = 0
        for match in _SPACE_RUN.finditer(text):
            byte_offset += len(text[char_offset : match.start()].encode())
            char_offset = match.start()
            run_counts = [counts[byte_offset]]
            self._extend_word(run_counts, self._split(match[0])[0][0])
            counts[byte_offset : byte_offset + len(run_counts)] = run_counts

    def _extend_word(self, counts: list[int], word: str) -> None:
        state = 0
        transitions = self._next
        last_lengths = self._last_lengths
        for symbol in map(ord, word):
            state = transitions.get(state << 9 | symbol) or self._step(state, symbol)
            counts.append(counts[-last_lengths[state]] + 1)

    def _step(self, state: int, symbol: int) -> int:
        last_tokens = self._states[state]
        suffix = "".join(token[-1] for token in last_tokens[1:]) + chr(symbol)
        while suffix not in self._beginnings:
            suffix, last_tokens = suffix[1:], last_tokens[1:]
        last_token = next(
            token
            for start, previous in enumerate(last_tokens)
            if (token := self._tokens.get(suffix[start:]))
            and self._compatible(previous, token)
        )
        last_tokens = (*last_tokens, last_token)
        if last_tokens not in self._numbers:
            self._numbers[last_tokens] = len(self._states)
            self._states.append(last_tokens)
            self._last_lengths.append(len(last_token))
        self._next[state << 9 | symbol] = self._numbers[last_tokens]
        return self._numbers[last_tokens]

    def _compatible(self, previous: str, token: str) -> bool:
        merged = self._merge(previous + token)
        return len(merged) == 1 + bool(previous) and merged[-1].value == token
