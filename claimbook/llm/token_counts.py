"""Count tokens per document without a shuffle. Python workers return only the counts, not the tokens."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimbook.llm.batches import BATCH_BYTES, map_batches
from claimbook.llm.encoder import BatchEncoder


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row, using a `tokenizers` JSON file.

    No BOS or EOS token is added, and a special token's string inside a text counts as that token. Texts are
    encoded in batches of about `batch_bytes`, split at boundaries that cannot change the count.

    Null and empty texts have zero tokens. Rows with null or duplicate ids are counted normally, and other
    columns are ignored. Invalid UTF-8 is counted as U+FFFD, including in `n_bytes`.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def init_task():
        encoder = BatchEncoder(tokenizer_json, batch_bytes)

        def count_batch(batch: pa.RecordBatch) -> dict:
            texts = batch["text"]
            return {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(texts),
                "n_tokens": encoder.lengths(texts),
            }

        return count_batch

    return map_batches(documents, init_task, "n_bytes long, n_tokens long", batch_bytes)
