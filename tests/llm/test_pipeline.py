from collections import defaultdict

import numpy as np

import corpus_pipeline
from claimbook.llm.queries import read_documents
from claimbook.scratch import stage_as_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    sentence,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def test_pipeline_applies_every_stage(spark, tmp_path, library_ids):
    paragraph = sentence(1, 300)
    long_text = prose(2, 3000)
    retained_texts = {
        1: prose(3),
        2: prose(4),
        4: paragraph,
        6: long_text,
        7: prose(5),
        None: prose(6),
    }
    rows = [
        *retained_texts.items(),
        (3, prose(4) + "\nAll rights reserved."),
        (5, paragraph + " One more."),
        (7, prose(5)),
        (8, " | ".join(sentence(7, 80).split())),
        (9, "Home\n" + prose(8)),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    with_conflicting_columns(corpus(spark, rows)).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_ids_by_doc = defaultdict(list)
    for doc_id, ids in collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece"), "doc_id", "ids"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 2]
        for doc_id, text in (retained_texts | {9: prose(8)}).items()
    }


def test_stages_preserve_schema_and_retain_most_sample_documents(spark, sample_data):
    documents_df = read_documents(spark, sample_data)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage_as_parquet(stage(spark, documents_df, sample_data))
        assert result_df.dtypes == documents_df.dtypes
        assert 0.75 * documents_df.count() < result_df.count() < documents_df.count()
        assert result_df.where("n_chars != length(text)").isEmpty()
        documents_df = result_df


def test_empty_input(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_writes_packed_pieces(spark, tmp_path, library_ids):
    corpus(spark, [prose(1), None]).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "pieces")])
    pieces_df = spark.read.parquet(str(tmp_path / "pieces"))
    assert collect_tuples(pieces_df.groupBy("doc_id").sum("length")) == [
        (0, len(library_ids(prose(1))) + 1)
    ]
