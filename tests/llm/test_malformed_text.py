"""Test handling of invalid UTF-8, which can occur in crawled text. The corrupted texts are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimbook.llm import queries
from claimbook.llm.bpe import ByteLevelBpe
from claimbook.llm.encoder import resolve_tokenizer_path
from tests.llm.support import prose, sentence
from tests.support import make_dataframe, collect_tuples

PARAGRAPH = sentence(1, 200).encode()
RAW_TEXTS = {
    1: PARAGRAPH + b" Un caf\xe9 noir.",
    2: PARAGRAPH + b" Un caf\xe9 noir.",
    3: PARAGRAPH + b" Un caf\xe8 noir.",
    4: b"\xff MIT License, cut off \xe3\x80",
    5: prose(2).encode(),
}
DECODED_TEXTS = {
    doc_id: raw.decode(errors="replace") for doc_id, raw in RAW_TEXTS.items()
}


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("malformed")
    df = make_dataframe(
        spark,
        "doc_id long, text string",
        [(doc_id, raw.hex()) for doc_id, raw in RAW_TEXTS.items()],
    )
    df = df.withColumn("text", F.unhex("text").cast("string"))
    df.coalesce(1).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_invalid_bytes_are_tokenized_as_replacement_characters(
    spark, location, library_ids
):
    counts = collect_tuples(
        queries.token_counts(spark, location), "doc_id", "n_bytes", "n_tokens"
    )
    assert sorted(counts) == [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in DECODED_TEXTS.items()
    ]
    bpe = ByteLevelBpe(spark, resolve_tokenizer_path(queries.RANKS))
    encoded_df = bpe.encode(queries.read_documents(spark, location))
    assert (
        dict(
            collect_tuples(encoded_df.select("doc_id", bpe.decode("ids").alias("text")))
        )
        == DECODED_TEXTS
    )


def test_clusters_near_duplicates(spark, location):
    class_ids = dict(
        collect_tuples(queries.similar_documents(spark, location), "doc_id", "class_id")
    )
    assert class_ids == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_exact_dedup_compares_decoded_text(spark, location):
    keep_ids = dict(
        collect_tuples(queries.exact_duplicates(spark, location), "doc_id", "keep_id")
    )
    assert keep_ids == {1: 3, 2: 3, 3: 3, 4: 4, 5: 5}


def test_detects_licenses(spark, location):
    assert collect_tuples(
        queries.license_labels(spark, location).where("labels != ''"),
        "doc_id",
        "labels",
    ) == [(4, "mit")]


def test_pipeline_packs_retained_documents(spark, location, library_ids):
    packed_ids = defaultdict(list)
    for doc_id, ids in collect_tuples(
        corpus_pipeline.run(spark, location).orderBy("piece"), "doc_id", "ids"
    ):
        packed_ids[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert packed_ids == {
        doc_id: [*library_ids(DECODED_TEXTS[doc_id]), 2] for doc_id in (1, 5)
    }
