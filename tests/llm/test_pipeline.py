"""Tests for each corpus pipeline stage and for file writers recovering from task failures."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

import corpus_pipeline
from cartwheel.llm import queries, token_shards, warc
from cartwheel.llm.tokenizing import get_tokenizer_path
from cartwheel.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    encode_with_reference_tokenizer,
    generate_text,
    sample,
)
from tests.support.fixtures import collect_multiset, ids, get_sample_dir


def test_stages_filter_deduplicate_and_pack_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    stage_dfs = [queries.read(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    input_ids, passed_rules, passed_classifier, deduplicated_ids, packed_ids = (
        set(ids(df, "doc_id")) for df in stage_dfs
    )

    assert [df.columns for df in stage_dfs[1:4]] == [stage_dfs[0].columns] * 3
    assert input_ids > passed_rules > passed_classifier > deduplicated_ids == packed_ids
    assert passed_rules == set(
        ids(queries.repetition_verdicts(spark, data_dir).filter("kept"), "doc_id")
    )
    assert stage_dfs[3].select("text").distinct().count() == len(deduplicated_ids)
    labels = {row["doc_id"]: row["quality"] for row in sample("labels").to_pylist()}
    confusion_matrix = Counter(
        (labels[doc_id], doc_id in passed_classifier)
        for doc_id in passed_rules & labels.keys()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_stages_handle_edge_case_rows_without_modifying_them(spark):
    documents_df = frame(spark, EDGE_CASE_ROWS)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, documents_df, get_sample_dir("sf0.001"))
        assert filtered_df.dtypes == documents_df.dtypes
        assert collect_multiset(filtered_df) <= collect_multiset(documents_df)
    assert set(
        collect_multiset(
            pack(spark, documents_df, get_sample_dir("sf0.001")).select("doc_id")
        )
    ) == {row[:1] for row in EDGE_CASE_ROWS}


def test_empty_input_returns_no_rows(spark, tmp_path):
    for table in ("documents", "labels"):
        queries.read(spark, get_sample_dir("sf0.001"), table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rule_filter_evaluates_udf_once_without_shuffle(spark, capsys):
    corpus_pipeline.keep_by_rules(
        spark, queries.read(spark, get_sample_dir("sf0.001"), "documents"), ""
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.fixture
def failing_writers(monkeypatch):
    """Make the first attempt of every task fail after it has written and closed its files."""

    def fail_first_attempt(map_batches):
        def patched(rows, transform, fields):
            def flaky_transform(batches):
                yield from transform(batches)
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("made-up loss of an executor")

            return map_batches(rows, flaky_transform, fields)

        return patched

    for module in (token_shards, warc):
        monkeypatch.setattr(
            module, "map_batches", fail_first_attempt(module.map_batches)
        )


def test_readers_ignore_files_from_failed_task_attempts(
    spark, tmp_path, failing_writers
):
    rows = [(doc_id, generate_text(20, doc_id)) for doc_id in range(30)]
    output_dir = str(tmp_path)
    token_shards.write_token_shards(
        frame(spark, rows),
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    stored_df = token_shards.read_token_shards(spark, output_dir).select(
        "doc_id", "ids"
    )
    assert collect_multiset(stored_df) == Counter(
        encode_with_reference_tokenizer("byte_bpe_50k.json", rows, 2)
    )
    assert (
        len(list(Path(output_dir, "tokens").iterdir()))
        == 2 * spark.read.parquet(f"{output_dir}/manifest").count()
    )

    warc.write_archive(
        frame(spark, rows).selectExpr(
            "doc_id AS page_id", "'u' AS url", "text AS html"
        ),
        output_dir,
    )
    assert collect_multiset(
        warc.read_archive(spark, output_dir).selectExpr("page_id", "string(payload)")
    ) == Counter(rows)
