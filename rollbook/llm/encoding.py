"""Vectorized batch tokenization that produces the same token ids as the tokenizers library."""

import json
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rollbook.llm.arrays import SortedHashes, lengths_to_offsets, concat_ranges
from rollbook.llm.chunks import PLAIN_LETTERS, ChunkMapper, ChunkValues
from rollbook.llm.texts import Texts

_NO_TOKEN = -1


class Encoder:
    """Batch encoder backed by a serialized tokenizer that each worker loads once."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        full_ids, *chunk_ids = (
            _ids(tokenizer, text) for text in ("a b\nc", "a", " b", "\nc")
        )
        if not tokenizer.pre_tokenizer or full_ids != sum(chunk_ids, []):
            raise ValueError(
                "The tokenizer must split words from the white space after them."
            )
        self._definition = tokenizer_json

    def encode(self, texts: Texts, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Append `eos_id` to each encoded text and return the flat ids and per-text token counts."""
        ids, starts, sizes, chunk_offsets = self._chunker.look_up(texts)
        offsets = lengths_to_offsets(sizes)[chunk_offsets]
        return (
            np.insert(ids.take(concat_ranges(starts, sizes)), offsets[1:], eos_id),
            np.diff(offsets) + 1,
        )

    @cached_property
    def _chunker(self) -> ChunkMapper:
        tokenizer = Tokenizer.from_str(self._definition)
        merges = _BpeMerges(tokenizer, json.loads(self._definition)["model"])
        return ChunkMapper(
            tokenizer,
            lambda chunk: array("i", _ids(tokenizer, chunk)).tobytes(),
            merges.apply if merges.agree_with(tokenizer) else None,
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


class _BpeMerges:
    """Vectorized byte-level BPE merges for batches of words made of `PLAIN_LETTERS`."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        vocab = tokenizer.get_vocab()
        suffix = model.get("end_of_word_suffix") or ""
        rules = [
            (vocab[a], vocab[b], vocab.get(a + b, _NO_TOKEN))
            for a, b in model.get("merges", ())
        ]
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = SortedHashes(left << 32 | right)
        self._inner, self._final = np.full((2, 256), _NO_TOKEN, np.int32)
        for char in f" {PLAIN_LETTERS}":
            normalized = (
                tokenizer.normalizer.normalize_str(char)
                if tokenizer.normalizer
                else char
            )
            symbols = "".join(
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )
            for byte, symbol in zip(char.encode(), symbols):
                self._inner[byte] = vocab.get(symbol, _NO_TOKEN)
                self._final[byte] = vocab.get(symbol + suffix, _NO_TOKEN)

    def agree_with(self, tokenizer: Tokenizer) -> bool:
        """Check that `apply` matches the tokenizer for each plain letter in each word position."""
        words = [
            word
            for c in PLAIN_LETTERS
            for word in (f"{c}ing", f" The{c}", f" un{c}able")
        ]
        ids, starts, sizes = self.apply(Texts(pa.array(words)))
        encoded = (
            ids[start : start + size].tolist() for start, size in zip(starts, sizes)
        )
        return all(
            actual_ids == _ids(tokenizer, word)
            for actual_ids, word in zip(encoded, words)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Ranks are unsigned, so -1 (no merge) sorts last."""
        pairs = left.astype(np.int64) << 32 | right.astype(np.uint32)
        return self._pairs.find(pairs.ravel()).astype(np.uint32).reshape(pairs.shape)

    def apply(self, words: Texts) -> ChunkValues:
        """Apply BPE merges to words batched by length, longest first.

        Each step merges every word's lowest-ranked pair and moves it to the next shorter batch.
        """
        ids = self._inner.take(words.data)
        ids[words.ends - 1] = self._final.take(words.data[words.ends - 1])
        starts = words.starts + (ids[words.starts] == _NO_TOKEN)
        lengths = words.ends - starts
        sizes = np.zeros(len(words), np.int64)
        # Each token row includes the separators before and after its word, which never merge.
        rows = np.zeros(0, np.int64)
        tokens = np.zeros((0, lengths.max() + 2), np.int32)
        ranks = np.zeros((0, lengths.max() + 1), np.uint32)
        for length in range(lengths.max(), 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            positions = np.arange(length + 2)
            new_tokens = ids.take(starts[new_rows, None] + positions - 1)
            rows = np.append(rows, new_rows)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            done = np.flatnonzero(min_rank >= len(self._merged))
            active = min_rank < len(self._merged)
            ids[starts[rows[done], None] + positions[:-2]] = tokens[done, 1:-1]
            sizes[rows[done]] = length

            rows = rows[active]
            merge_pos = merge_pos[active]
            merged = self._merged[min_rank[active]]
            tokens = tokens.compress(active, axis=0)
            ranks = ranks.compress(active, axis=0)
            left_mask = positions[:-1] <= merge_pos[:, None]
            row_idx = np.arange(len(merge_pos))
            tokens = np.where(left_mask, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(left_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            tokens[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos - 1] = self._ranks(
                tokens[row_idx, merge_pos - 1], merged
            )
            ranks[row_idx, merge_pos] = self._ranks(
                merged, tokens[row_idx, merge_pos + 1]
            )
        return ids, starts, sizes
