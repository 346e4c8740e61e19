"""Batch encoding that splits texts of any length into short segments for the `tokenizers` library.

Byte-level BPE never merges across matches of its pre-tokenization regex, so a text can be split at any guaranteed
match boundary. Most segments are single words, and results are cached to avoid re-encoding duplicates.
Texts larger than a batch are processed in chunks, so the memory needed to count tokens is bounded by the batch size.
"""

import codecs
import os
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimbook.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    to_byte_buffer,
    from_byte_buffer,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Input limit per `tokenizers` call. The library needs about 100 bytes of memory per input byte.
_CALL_BYTES = 128 << 10
# Segments and their token ids are cached across batches until the cache exceeds this size.
_MEMORY_BYTES = 10 << 20
# Maximum context needed on each side of a position to decide whether it is a safe split point.
_CONTEXT_BYTES = 3
# A segment guaranteed to be a single pre-token: an optional space followed by Latin, Greek or Cyrillic letters.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"


def byte_level_alphabet() -> str:
    """Return the vocabulary character for each byte: itself if visible, else the next code point from U+0100."""
    code_points = count(256)
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class BatchEncoder:
    """Encode texts to the same ids as `tokenizers`, without adding special tokens, truncating or padding.

    Texts are split only for byte-level tokenizers with the standard pre-tokenization regex; others get whole texts.
    """

    def __init__(self, tokenizer_json: str, chunk_bytes: int = BATCH_BYTES):
        # Disable tokenizer parallelism by default, since a Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._safe_pairs = (
            _safe_pairs(self.tokenizer) if _supports_splitting(self.tokenizer) else None
        )
        self._stretch_bytes = chunk_bytes
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(
            sum(chunk_offsets for _, chunk_offsets in self._stretches(texts))
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's start offset, ending with the total token count."""
        ids, token_offsets = [], 0
        for segment_ids, chunk_offsets in self._stretches(texts):
            ids.append(
                to_byte_buffer(segment_ids.dictionary_decode())[0].view(TOKEN_ID_DTYPE)
            )
            token_offsets += chunk_offsets
        return np.concatenate(ids), token_offsets

    def _forget(self) -> None:
        self._known_pieces = self._known_ids = pa.array([], pa.large_binary())

    def _stretches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
        """For each chunk, yield its segments' token ids as bytes and each text's token offset within the chunk.

        A chunk ends at its last safe split point, and the remaining bytes carry over to the next chunk.
        """
        data, text_offsets = to_byte_buffer(texts)
        last_split = 0
        for start in range(0, max(len(data), 1), self._stretch_bytes):
            window_start = max(start - _CONTEXT_BYTES, 0)
            stop = start + self._stretch_bytes
            window_splits = self._cuts(
                data[window_start : stop + _CONTEXT_BYTES],
                _positions_in_range(text_offsets, start, stop) - window_start,
            )
            splits = np.concatenate(
                [
                    [last_split],
                    _positions_in_range(window_splits + window_start, start, stop),
                ]
            )
            segment_ids, token_offsets = self._encode(from_byte_buffer(data, splits))
            yield segment_ids, token_offsets[
                np.searchsorted(splits, text_offsets.clip(last_split, splits[-1]))
            ]
            last_split = splits[-1]

    def _encode(self, segments: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return each segment's token ids as bytes, and the token offsets, ending with the total token count."""
        if self._known_pieces.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        n_cached = len(self._known_pieces)
        # Dictionary encoding assigns indices in order of first occurrence, so cached segments keep their indices.
        dict_array = pa.concat_arrays(
            [self._known_pieces, segments]
        ).dictionary_encode()
        indices = dict_array.indices[n_cached:]
        uncached = dict_array.dictionary[n_cached:]
        new_ids = [
            self._encode_pieces(uncached[span])
            for span in slice_by_bytes(pc.binary_length(uncached), _CALL_BYTES)
        ]
        self._known_pieces, self._known_ids = dict_array.dictionary, pa.concat_arrays(
            [self._known_ids, *new_ids]
        )

        n_tokens = (
            pc.binary_length(self._known_ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
        )[indices.to_numpy()]
        return pa.DictionaryArray.from_arrays(indices, self._known_ids), np.concatenate(
            [[0], np.cumsum(n_tokens)]
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        if self._safe_pairs is not None:
            is_split[1:-1] = self._safe_pairs.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
            # Two-byte characters from U+00C0 onward are never whitespace, regardless of their last byte.
            is_split[2:-1] |= (data[:-2] >= 0xC3) & (data[2:] == ord(" "))
            # For text without spaces, split between an ideograph (U+5000-U+9FFF) and CJK punctuation (U+3000-U+3002).
            candidates = np.flatnonzero(data[3:-2] == 0xE3) + 3
            follows_ideograph = (data[candidates - 3] >= 0xE5) & (
                data[candidates - 3] <= 0xE9
            )
            is_split[
                candidates[
                    follows_ideograph
                    & (data[candidates + 1] == 0x80)
                    & (data[candidates + 2] <= 0x82)
                ]
            ] = True
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes. Single words skip pre-tokenization and go straight to BPE."""
        strings = segments.cast(pa.large_string())
        is_word = pc.match_substring_regex(strings, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word &= self._safe_pairs is not None
        tokenize = self.tokenizer.model.tokenize
        alphabet = byte_level_alphabet()
        words = segments.filter(is_word).to_numpy(zero_copy_only=False)
        ids = [
            [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(word, "strict", alphabet)[0]
                )
            ]
            for word in words
        ]
        non_word_encodings = self.tokenizer.encode_batch_fast(
            strings.filter(~is_word).to_pylist(), add_special_tokens=False
        )
        id_lists = pa.array(
            ids + [encoding.ids for encoding in non_word_encodings],
            pa.large_list(pa.uint32()),
        )
        encoded = from_byte_buffer(
            id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE),
            id_lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize,
        )
        return encoded.take(
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )


def _positions_in_range(positions: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the positions in the interval (start, stop]. The input must be sorted."""
    return positions[slice(*np.searchsorted(positions, [start, stop], "right"))]


def _supports_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            token.content.isascii()
            and " " not in token.content
            and not token.content.isalpha()
            for token in added_tokens
        )
    )


def _safe_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that the pre-tokenization regex always splits.

    A split is guaranteed where whitespace follows non-whitespace and, within ASCII, after a run of letters or digits.
    """
    # U+3000 is the highest whitespace code point.
    whitespace_end_bytes = {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
    is_safe = np.zeros((256, 256), bool)
    is_safe[
        np.ix_(
            [byte for byte in range(256) if byte not in whitespace_end_bytes],
            list(b" \t\r\n"),
        )
    ] = True
    for left_chars, right_chars in (
        (ascii_letters, digits + punctuation),
        (digits, ascii_letters + punctuation),
    ):
        is_safe[np.ix_(list(left_chars.encode()), list(right_chars.encode()))] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        for pair in pairwise(token.content.encode()):
            is_safe[pair] = False
    return is_safe.ravel()
