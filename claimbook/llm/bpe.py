"""Shuffle-free byte-level BPE encoding and decoding over Arrow batches, using a token ranks file."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from claimbook.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    to_byte_buffer,
    from_byte_buffer,
    map_batches,
    configure_workers,
)
from claimbook.llm.encoder import TOKEN_ID_DTYPE, BatchEncoder, byte_level_alphabet


def tokenizer_from_ranks(ranks_path: str) -> Tokenizer:
    """Build a tokenizer from a file with one base64-encoded token and its rank per line.

    Rank-based BPE merges the adjacent pair that forms the lowest-ranked token. This is equivalent to a merge list
    containing every two-way split of each token, ordered by rank.
    """
    alphabet = byte_level_alphabet()
    entries = (
        line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
    )
    ranks = {
        "".join(alphabet[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in entries
    }
    if missing := set(alphabet) - ranks.keys():
        raise ValueError(
            f"{ranks_path} has no rank for {len(missing)} of the 256 bytes"
        )
    candidate_pairs = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    return tokenizer


class ByteLevelBpe:
    """Rank-based byte-level BPE tokenizer with the standard pre-tokenization regex and no special tokens."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        configure_workers(spark)
        tokenizer = tokenizer_from_ranks(ranks_path)
        self._definition = tokenizer.to_str()
        char_to_byte = {char: byte for byte, char in enumerate(byte_level_alphabet())}
        rank_to_bytes = {
            rank: bytes(map(char_to_byte.get, token))
            for token, rank in tokenizer.get_vocab().items()
        }
        self._token_bytes = pa.array(
            map(rank_to_bytes.get, range(max(rank_to_bytes) + 1)), pa.binary()
        )

    def encode(self, documents: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Tokenize each row into `doc_id`, token `ids` and the character offsets `starts` and `ends`.

        Offsets count code points and are zero-based and end-exclusive. A character split across tokens is included
        in each token's span. Null and empty texts produce no tokens. Rows with a null or duplicate `doc_id` are
        encoded normally, and other columns are ignored. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return self._encoded(documents, batch_bytes, with_round_trip=False)

    def round_trip(
        self, documents: DataFrame, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Run `encode` and `decode_bytes` in one pass to avoid serializing the ids to a second worker.

        Adds the `decoded` bytes and `id_bytes`, the ids packed as little-endian unsigned 32-bit integers.
        """
        return self._encoded(documents, batch_bytes, with_round_trip=True)

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode an array of token ids to raw bytes, or null for a null array. A null or unknown id fails the job.

        Concatenating decoded consecutive slices matches decoding the whole array, even if a character spans slices.
        """
        token_bytes = self._token_bytes

        def decode_in_batches(id_lists: pa.Array) -> pa.Array:
            spans = slice_by_bytes(
                id_lists.value_lengths().fill_null(0),
                BATCH_BYTES // TOKEN_ID_DTYPE.itemsize,
            )
            return pa.concat_arrays(
                [_decode_tokens(id_lists[span], token_bytes) for span in spans]
            )

        return F.arrow_udf(decode_in_batches, "binary")(ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def _encoded(
        self, documents: DataFrame, batch_bytes: int, with_round_trip: bool
    ) -> DataFrame:
        tokenizer_json = self._definition
        token_bytes = self._token_bytes

        def make_batch_fn():
            encoder = BatchEncoder(tokenizer_json, batch_bytes)
            token_sizes = np.diff(to_byte_buffer(token_bytes)[1])

            def encode_batch(batch: pa.RecordBatch) -> dict:
                ids, token_offsets = encoder.ids(batch["text"])
                starts, ends = _character_offsets(
                    batch["text"], token_sizes[ids], token_offsets
                )
                flat = {"ids": ids, "starts": starts, "ends": ends}
                result = {
                    name: pa.ListArray.from_arrays(
                        token_offsets, flat[name].astype(np.int32)
                    )
                    for name in flat
                }
                if with_round_trip:
                    result["id_bytes"] = from_byte_buffer(
                        ids, token_offsets * TOKEN_ID_DTYPE.itemsize
                    )
                    result["decoded"] = _decode_tokens(result["ids"], token_bytes)
                return {"doc_id": batch["doc_id"], **result}

            return encode_batch

        columns_ddl = "ids array<int>, starts array<int>, ends array<int>"
        if with_round_trip:
            columns_ddl += ", id_bytes binary, decoded binary"
        return map_batches(documents, make_batch_fn, columns_ddl, batch_bytes)


def _decode_tokens(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Return the concatenated token bytes for each list of ids."""
    tokens = token_bytes.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("Cannot decode an id that is null or not in the vocabulary")
    data, byte_offsets = to_byte_buffer(tokens)
    row_offsets = byte_offsets[
        np.concatenate(
            [[0], np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        )
    ]
    return pc.if_else(
        id_lists.is_valid(), from_byte_buffer(data, row_offsets).cast(pa.binary()), None
    )


def _character_offsets(
    texts: pa.Array, token_sizes: np.ndarray, token_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte sizes to start and end character offsets per text. The tokens must cover the texts exactly."""
    data, text_offsets = to_byte_buffer(texts)
    is_continuation = (data & 0xC0) == 0x80
    cumulative_chars = np.concatenate([[0], np.cumsum(~is_continuation)])
    text_starts = np.repeat(cumulative_chars[text_offsets[:-1]], np.diff(token_offsets))
    byte_ends = np.cumsum(token_sizes)
    return (
        cumulative_chars[byte_ends - token_sizes + 1] - 1 - text_starts,
        cumulative_chars[byte_ends] - text_starts,
    )
