"""Tests that each stage takes effect and that the full pipeline leaves clean documents intact."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline as pipeline
from tapewire.llm import jobs
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "row",
    "block",
    "class_id",
    "kept_text",
    "lang_pred",
    "a.b",
]


def corpus(spark, rows: list[tuple]):
    full_rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows]
    docs_df = spark.createDataFrame(full_rows, SCHEMA).coalesce(2)
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def test_drops_toxic_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    retained_by_id = collect_by_id(
        pipeline.drop_toxic(spark, jobs.read(spark, data_dir, "documents"), data_dir)
    )
    labels = jobs.read(spark, data_dir, "labels").collect()
    assert np.mean([row.doc_id in retained_by_id for row in labels if row.toxic]) < 0.15
    assert (
        np.mean([row.doc_id in retained_by_id for row in labels if not row.toxic])
        > 0.99
    )


def test_removes_near_duplicates_and_repeated_passages(spark, small_dir):
    text = generate_text(1, 200)
    passage = generate_text(2, 60)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} x"),
        (3, f"a\n{passage}"),
        (5, None),
        (6, ""),
    ]
    rows += [
        (4, f"{generate_text(3, 30)}\n{passage} end"),
        (7, " ".join(text.split()[:40])),
    ]
    deduped_df = pipeline.drop_near_duplicates(spark, corpus(spark, rows), small_dir)
    assert sorted(collect_by_id(deduped_df)) == [1, 3, 4, 5, 6, 7]
    result = collect_by_id(pipeline.cut_repeated_passages(spark, deduped_df, small_dir))
    expected = {
        1: text,
        3: f"a\n{passage}",
        4: f"{generate_text(3, 30)}\nend",
        5: None,
        6: "",
    }
    assert {doc_id: row.text for doc_id, row in result.items()} == expected
    assert result[4].n_chars == len(expected[4])


def test_drops_texts_without_letters(spark, small_dir):
    docs_df = corpus(spark, [(1, "words"), (2, "1 2 3"), (3, None), (4, "")])
    for input_df in (docs_df, docs_df.withColumn("lang", lit(None))):
        assert list(
            collect_by_id(pipeline.drop_unidentified(spark, input_df, small_dir))
        ) == [1]


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS), (None, "no key"), (3, "x")]]
)
@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES[:-1]])
def test_stages_preserve_columns_for_edge_case_and_empty_inputs(
    spark, small_dir, stage, rows
):
    docs_df = corpus(spark, rows)
    result_df = stage(spark, docs_df, small_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert {row[5:] for row in result_df.collect()} == (
        {("mine",) * len(CONFLICTING_COLUMNS)} if rows else set()
    )


def test_stages_handle_duplicate_rows_and_very_long_text(spark, small_dir):
    long_text = generate_text(1, 150_000)
    docs_df = corpus(
        spark,
        [
            (1, long_text),
            (2, generate_text(2, 30)),
            (2, generate_text(2, 30)),
            (3, "hi"),
            (3, "hi"),
        ],
    )
    expected_by_stage = [1, 2, 2, 3, 3], [1, 2, 2, 3, 3], [1, 2, 3], [1, 2, 3, 3]
    for (_, stage), expected_ids in zip(pipeline.STAGES, expected_by_stage):
        rows = sorted(
            stage(spark, docs_df, small_dir).select("doc_id", "text").collect()
        )
        assert ([row.doc_id for row in rows], rows[0].text) == (expected_ids, long_text)
    first_segments_df = pipeline.pack_sequences(spark, docs_df, small_dir).where(
        "start = 0"
    )
    assert sorted(row.doc_id for row in first_segments_df.collect()) == [1, 2, 2, 3, 3]


def test_empty_corpus_produces_no_sequences(spark, small_dir, tmp_path):
    for table in ("documents", "labels"):
        jobs.read(spark, small_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert pipeline.run(spark, str(tmp_path)).isEmpty()


def test_full_pipeline_keeps_most_documents_intact(
    spark, small_dir, small_texts, tokenizers_ids
):
    packed: dict[int, bytes] = {}
    for segment in pipeline.run(spark, small_dir).orderBy("start").collect():
        packed[segment.doc_id] = packed.get(segment.doc_id, b"") + segment.ids
    assert len({small_texts[doc_id] for doc_id in packed}) == len(packed)
    is_intact = [
        np.frombuffer(token_bytes, "<u4").tolist()
        == [*tokenizers_ids(small_texts[doc_id]), 0]
        for doc_id, token_bytes in packed.items()
    ]
    assert 0.6 * len(small_texts) < sum(is_intact) < len(packed) < len(small_texts)
