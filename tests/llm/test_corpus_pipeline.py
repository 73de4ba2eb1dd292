from __future__ import annotations

import shutil
from pathlib import Path

import corpus_pipeline
from starloom.operators.snapshots import stored_snapshot
from starloom.sources.records import from_records
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_packed_token_ids_reflect_every_stage(
    spark, tmp_path, sample_folder, library_ids
):
    clean_text = make_prose(20, seed=7)
    # The password is a dummy test value.
    injected_docs = {
        -6: clean_text,
        -5: clean_text,
        -4: clean_text.replace(".", " really.", 2),
        -3: " | ".join(words(100, seed=8)),
        -2: make_prose(3, seed=9) + ' password = "not-a-real-one"',
        -1: None,
    }
    injected_df = from_records(
        spark, [(*row, None, None, None) for row in injected_docs.items()], SCHEMA
    )
    sample_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    sample_df.union(injected_df).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(Path(sample_folder, "labels.parquet"), tmp_path)

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).sort("piece").collect():
        token_ids_by_doc.setdefault(piece["doc_id"], []).extend(
            unpack_token_ids(piece["ids"])
        )
    assert {doc_id: ids for doc_id, ids in token_ids_by_doc.items() if doc_id < 0} == {
        -6: [*library_ids(clean_text), 2],
        -2: [*library_ids(make_prose(3, seed=9) + ' password = "[SECRET]"'), 2],
    }
    assert len(token_ids_by_doc) > 0.7 * sample_df.count()


def test_filter_stages_preserve_schema_for_edge_case_rows(spark, sample_folder):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "kept", "secrets", "row", "id", "length"
    )
    expected_dtypes = docs_df.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = stored_snapshot(stage(spark, docs_df, sample_folder))
        assert docs_df.dtypes == expected_dtypes
    assert_rows_equal(
        pack(spark, docs_df, sample_folder).where("piece = 0")[["doc_id"]],
        [(6,), (2**40,)],
    )


def test_every_stage_returns_no_rows_for_empty_input(spark, sample_folder):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, from_records(spark, [], SCHEMA), sample_folder).collect() == []
        )
