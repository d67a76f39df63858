"""Process each distinct word once, for tokenizers that split at the end of a word.

Such a tokenizer encodes a text as the concatenated tokens of its chunks, where a chunk is a word
with its leading whitespace, or the punctuation after a word. Most chunks are plain words, which are
processed in a vectorized batch. The rest are processed individually and cached.
"""

import os
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.texts import Texts, to_binary_array

CHUNK_SLICE_BYTES = 2**22
# A plain word contains only these letters, with an optional leading space.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

_PLAIN_WORD = f"^ ?[{PLAIN_LETTERS}]{{1,32}}$"
_CACHED_CHUNKS, _LONGEST_CACHED = 200_000, 64
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# A flat array of 32-bit values, plus each chunk's start offset and length in that array.
ChunkValues = tuple[np.ndarray, np.ndarray, np.ndarray]


def read_tokenizer(file_name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition. `directory` defaults to $TOKENIZER_DIR."""
    tokenizer = Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


class ChunkMapper:
    """Map chunks to values, using `batch_fn` (if given) for plain words and `chunk_fn` otherwise."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        chunk_fn: Callable[[str], bytes],
        batch_fn: Callable[[Texts], ChunkValues] | None,
    ):
        self._one = chunk_fn
        self._cached = lru_cache(_CACHED_CHUNKS)(chunk_fn)
        self._many = batch_fn
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        delimiters = [
            c
            for c in string.punctuation
            if c not in added_token_chars and len(pre_tokenize(f"a{c}")) == 2
        ]
        # Lookup table by adjacent byte pair: whether a chunk may start at the second byte.
        boundary_table = np.zeros((256, 256), bool)
        boundary_table[list(b" \n"), ord(" ") + 1 :] = True
        boundary_table[
            np.ix_(list(map(ord, delimiters)), [c.encode()[-1] for c in PLAIN_LETTERS])
        ] = True
        self._cuts = boundary_table.ravel()

    def look_up(
        self, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the `ChunkValues` of all chunks in order, plus offsets delimiting each text's chunks."""
        chunk_starts = self._chunk_starts(texts)
        chunks = pc.dictionary_encode(to_binary_array(chunk_starts, texts.data))
        distinct_chunks = chunks.dictionary.cast("string")
        is_plain = np.asarray(
            pc.match_substring_regex(distinct_chunks, _PLAIN_WORD)
        ) & bool(self._many)
        results = [
            (self._cached if len(chunk) <= _LONGEST_CACHED else self._one)(chunk)
            for chunk in distinct_chunks.filter(~is_plain).to_numpy(
                zero_copy_only=False
            )
        ]
        values = np.frombuffer(b"".join(results), np.int32)
        starts, sizes = np.empty((2, len(distinct_chunks)), np.int64)
        sizes[~is_plain] = [len(result) // 4 for result in results]
        starts[~is_plain] = lengths_to_offsets(sizes[~is_plain])[:-1]
        if is_plain.any():
            plain_values, plain_starts, sizes[is_plain] = self._many(
                Texts(distinct_chunks.filter(is_plain))
            )
            values, starts[is_plain] = np.append(
                values, plain_values
            ), plain_starts + len(values)
        separators = np.searchsorted(chunk_starts, texts.ends)
        chunk_ids = np.delete(chunks.indices.to_numpy(), separators)
        text_offsets = np.append(0, separators - np.arange(len(texts)))
        return values, starts.take(chunk_ids), sizes.take(chunk_ids), text_offsets

    def _chunk_starts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        byte_pairs = np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
        is_start = np.append(False, self._cuts[byte_pairs])
        # The last byte alone cannot identify a multibyte character as a letter or as whitespace.
        after_multibyte = np.flatnonzero(is_start[1:] & (data[:-1] >= 0x80)) + 1
        is_non_space = ~np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)
        is_plain = data[after_multibyte - 2] == 0xC3
        is_start[after_multibyte] = np.where(
            data[after_multibyte] <= ord(" "), is_non_space, is_plain
        )
        is_start[texts.starts] = is_start[texts.ends] = is_start[texts.ends + 1] = True
        return np.flatnonzero(is_start)
