"""Vectorized word n-gram extraction for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Any odd number with well-mixed bits would do; this one is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NGrams:
    """The word n-grams of a batch of texts, flattened in text order. Words are split on ASCII whitespace.

    A text with fewer than `n` words yields one n-gram containing all its words. `owner` holds each n-gram's text
    index, `bounds` the offsets of each text's n-grams, and `n_words` each text's word count.
    """

    def __init__(self, texts: pa.Array, n: int):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        self.n_words = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
            minlength=len(texts),
        )

        ngram_counts = np.maximum(self.n_words - n + 1, 1)
        self.bounds = np.concatenate([[0], np.cumsum(ngram_counts)])
        self.owner = np.repeat(np.arange(len(texts)), ngram_counts)

        # Positions past the end of a short text map to an extra padding token, the empty string.
        self._vocabulary = words.dictionary
        word_ids = np.append(words.indices.to_numpy(), len(self._vocabulary))
        text_ends = np.cumsum(self.n_words)
        ngram_starts = (
            np.arange(len(self.owner))
            + (text_ends - self.n_words - self.bounds[:-1])[self.owner]
        )
        text_lengths = self.n_words[self.owner]
        self._words = [
            word_ids[np.where(offset < text_lengths, ngram_starts + offset, -1)]
            for offset in range(n)
        ]

    def numbers(self, per_text: bool = False) -> np.ndarray:
        """Return dense ids that are equal if and only if the n-grams are. With `per_text`, texts never share an id."""
        ngram_ids = self.owner if per_text else np.zeros_like(self.owner)
        for word_ids in self._words:
            composite_keys = (
                ngram_ids.astype(np.int64) * (len(self._vocabulary) + 1) + word_ids
            )
            ngram_ids = pa.array(composite_keys).dictionary_encode().indices.to_numpy()
        return ngram_ids

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each n-gram that is stable across batches."""
        return (self.long_hashes() >> np.uint64(32)).astype(np.uint32)

    def long_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each n-gram that is stable across batches."""
        vocabulary = [
            *self._vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
        hashes = np.zeros(len(self.owner), np.uint64)
        for word_ids in self._words:
            hashes = (hashes ^ word_hashes[word_ids]) * _HASH_MULTIPLIER
        return hashes
