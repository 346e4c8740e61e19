"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, pieces, and attention cost (the sum of squared piece lengths).
Pieces are processed longest first, and each is assigned to the sequence that stays within all limits and has the
smallest weighted norm of residual capacity.

Full-length pieces skip the search and the shuffle. The rest are hash-partitioned into pools of bounded size, so
that each pool reflects the corpus's length distribution, and the pools are packed in parallel.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimbook.llm.batches import from_byte_buffer, map_batches, configure_workers
from claimbook.llm.encoder import TOKEN_ID_DTYPE, BatchEncoder
from claimbook.scratch import stage_as_parquet

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the `weights` of residual tokens, pieces and attention in the best-fit norm.

    `attention` defaults to the cost of one full-length piece. A lower limit makes training step costs more
    uniform; a piece that exceeds it on its own is placed in a dedicated sequence.
    """

    tokens: int = 1024
    pieces: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0001, 0.0001)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("Every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The maximum tokens, pieces and attention cost per sequence."""
        return (
            self.tokens,
            self.pieces,
            self.tokens**2 if self.attention is None else self.attention,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenize, split and pack documents, returning one row per piece.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than a sequence are
    split; the first piece may be partial and the rest are full-length. The output columns are `doc_id`, `piece`
    (zero-based), `start` (token offset in the document), `length`, `ids` (little-endian uint32), `sequence_id`
    and `offset` (token offset in the sequence). Each pool has about `pool_tokens / capacity.tokens` pieces.

    Null or empty text encodes to just `end_id`. Rows with null or duplicate ids are packed normally, and pieces
    of equal length are ordered by `doc_id`. Other columns are ignored. Invalid UTF-8 is decoded as U+FFFD.
    """
    pieces = _tokenize_and_split(documents, tokenizer_path, end_id, capacity.tokens)
    return pack_pieces(pieces, capacity, pool_tokens)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_tokens: int = 8 << 20,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to pre-split pieces. See `pack_documents` for the schema."""
    pieces = stage_as_parquet(
        pieces.select(*_PIECE_COLUMNS, F.monotonically_increasing_id().alias("number"))
    )
    is_full = F.col("length") == capacity.tokens
    full_pieces = pieces.where(is_full)
    partial_pieces = pieces.where(~is_full)
    n_pools = max(1, math.ceil(partial_pieces.count() * capacity.tokens / pool_tokens))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("number", "ascending")]
        )
        first_piece_indices, offsets = best_fit(pool["length"].to_numpy(), capacity)
        # Use the row id of each sequence's first piece as the sequence id.
        assigned = pool.select(_PIECE_COLUMNS).append_column(
            "sequence_id", pool["number"].take(first_piece_indices)
        )
        return assigned.append_column("offset", pa.array(offsets))

    configure_workers(pieces.sparkSession)
    schema = StructType(
        [
            *pieces.select(_PIECE_COLUMNS).schema,
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    # Assign pools to partitions round-robin; hash partitioning would give some tasks several pools and others none.
    n_partitions = min(
        n_pools, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pooled = partial_pieces.withColumn(
        "pool", F.pmod(F.xxhash64("number"), n_pools).cast("int")
    )
    packed = (
        pooled.repartitionById(n_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed.union(full_pieces.select(*_PIECE_COLUMNS, "number", F.lit(0)))


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. Return, per piece, the index of its sequence's first piece and its token offset."""
    if (lengths > capacity.tokens).any():
        raise ValueError(
            f"A piece is longer than a sequence of {capacity.tokens} tokens"
        )
    limits = np.array(capacity.limits, float)
    weights = np.array(capacity.weights) / limits**2
    # Column i is the residual capacity of the sequence started by piece i; unused columns are -1 so nothing fits.
    residual = np.full((3, len(lengths)), -1.0)
    first_piece_indices = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(residual[0, :i] >= length)
        remaining = residual[:, candidates] - demand[:, None]
        norms = np.where((remaining >= 0).all(axis=0), weights @ remaining**2, np.inf)
        if np.isfinite(norms).any():
            first_piece_indices[i] = candidates[norms.argmin()]
            offsets[i] = capacity.tokens - residual[0, first_piece_indices[i]]
        else:
            residual[:, i] = limits
        residual[:, first_piece_indices[i]] -= demand
    return first_piece_indices, offsets


def _tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def init_task():
        encoder = BatchEncoder(tokenizer_json)

        def split_batch(batch: pa.RecordBatch) -> dict:
            ids, bounds = encoder.ids(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            n_pieces = -(-doc_lengths // max_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
            )
            end = (
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * max_tokens
            )
            length = np.minimum(end, max_tokens)
            return {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": end - length,
                "length": length,
                "ids": from_byte_buffer(
                    ids,
                    np.concatenate([[0], np.cumsum(length)]) * TOKEN_ID_DTYPE.itemsize,
                ),
            }

        return split_batch

    return map_batches(
        documents, init_task, "piece int, start long, length long, ids binary"
    )
