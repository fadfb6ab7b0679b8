"""Tests that run each corpus pipeline stage on the previous stage's output. The injected abusive text is synthetic."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.frames import text_or_empty
from millrace.session import materialize
from millrace.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples, column

INJECTED_DOCUMENTS = [
    (7000, "I will hurt you."),
    *[(7001, generate_text(1, 300)), (7002, generate_text(1, 300) + "\n")],
    *[
        (7003, generate_text(2, 300)),
        (7004, replace_words(generate_text(2, 300), 0, 2)),
    ],
]


def test_each_stage_takes_effect_and_preserves_input_columns(spark, sample_tables):
    docs_df = with_conflicting_columns(read_table(spark, sample_tables, "documents"))
    docs_df = materialize(
        docs_df.unionByName(
            make_documents(spark, INJECTED_DOCUMENTS + make_edge_case_rows()),
            allowMissingColumns=True,
        )
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, sample_tables))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(to_sorted_tuples(filtered_df)) < set(to_sorted_tuples(docs_df))
        dropped_ids[name], docs_df = (
            set(column(docs_df, "doc_id")) - set(column(filtered_df, "doc_id")),
            filtered_df,
        )

    injected_ids = {doc_id for doc_id, _ in INJECTED_DOCUMENTS + make_edge_case_rows()}
    assert dropped_ids["toxicity"] & injected_ids == {7000}
    assert dropped_ids["exact_dedup"] & injected_ids == {7001, 9000, 9001}
    assert dropped_ids["jaccard_join"] & injected_ids == {7004}

    decoded_col = (
        queries.byte_pair_encoding(spark).decode(col("token_ids")).cast("string")
    )
    round_trip_df = encode(spark, docs_df, sample_tables).select(
        "doc_id", decoded_col, "source"
    )
    assert to_sorted_tuples(round_trip_df) == to_sorted_tuples(
        docs_df.select("doc_id", text_or_empty(), "source")
    )


@pytest.mark.parametrize("rows", [0, 1])
def test_pipeline_handles_empty_and_single_row_input(
    spark, sample_tables, tmp_path, rows
):
    for name, count in (("documents", rows), ("labels", 0)):
        read_table(spark, sample_tables, name).limit(count).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    tokenised_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokenised_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "n_tokens",
        "token_ids",
        "token_offsets",
    ]
    assert tokenised_df.count() == rows
