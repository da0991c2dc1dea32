"""Tests for the built-in queries and corpus pipeline on sample, edge-case and empty datasets."""

import re
from hashlib import sha1

import pytest
from pyspark.sql.functions import avg, col, when

import corpus_pipeline
from barolake.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    add_conflicting_columns,
)
from tests.support import rows

TABLES = "documents", "labels", "benchmark", "conversations"
QUERIES_WITH_SQL = "substring_dedup", "host_quality_rules", "ngram_jaccard_join"
OTHER_QUERIES = (
    "toxicity sequence_packing token_counts benchmark_decontamination quality_classifier "
    "secret_scan chat_formatting"
).split()


def write_dataset_variant(spark, data_dir: str, folder, **transforms) -> str:
    """Copy a dataset to ``folder``, applying per-table transforms, and return its path."""
    for name in TABLES:
        table = transforms.get(name, lambda df: df)(queries.load(spark, data_dir, name))
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(spark, small_data, tmp_path_factory):
    def add_edge_cases(docs):
        high_quality = docs.join(
            queries.load(spark, small_data, "labels").filter("quality = 1"), "doc_id"
        )
        words = (
            high_quality.filter("n_chars > 2000")
            .orderBy("doc_id")
            .first()
            .text.split(" ")
        )
        # Synthetic token, not a real credential.
        secret_row = (
            950,
            f'{" ".join(words[::-1])} token = "{sha1(b"made up").hexdigest()}"',
        )
        extra_docs = documents(spark, [*EDGE_CASE_ROWS, secret_row])
        return add_conflicting_columns(
            docs.unionByName(extra_docs, allowMissingColumns=True)
        )

    return write_dataset_variant(
        spark, small_data, tmp_path_factory.mktemp("odd"), documents=add_edge_cases
    )


@pytest.fixture(scope="module")
def no_corpus(spark, small_data, tmp_path_factory):
    transforms = dict.fromkeys(TABLES, lambda df: df.limit(0))
    return write_dataset_variant(
        spark, small_data, tmp_path_factory.mktemp("empty"), **transforms
    )


@pytest.mark.parametrize("dataset", ["medium_data", "odd_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), data_dir)


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *OTHER_QUERIES])
def test_query_returns_no_rows_for_empty_tables(spark, no_corpus, name):
    assert getattr(queries, name)(spark, no_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity, "toxic"), (queries.quality_classifier, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_data, tmp_path, query, label
):
    scored = query(spark, medium_data)
    holdout = scored.filter("held_out").join(
        queries.load(spark, medium_data, "labels"), "doc_id"
    )
    assert (
        holdout.agg(avg((col("predicted") == col(label)).cast("int"))).first()[0] > 0.92
    )

    flipped = when(queries.held_out(label), 1 - col(label)).otherwise(col(label))
    flipped_dir = write_dataset_variant(
        spark, medium_data, tmp_path, labels=lambda df: df.withColumn(label, flipped)
    )
    assert rows(query(spark, flipped_dir), "doc_id", "score") == rows(
        scored, "doc_id", "score"
    )


def test_each_pipeline_stage_produces_expected_output(spark, odd_corpus, tmp_path):
    tables = [queries.load(spark, odd_corpus, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, tables[-1], odd_corpus).write.parquet(f"{tmp_path}/{name}")
        tables.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduped, decontaminated, masked, segments = (
        table.collect() for table in tables
    )

    quality = dict(rows(queries.load(spark, odd_corpus, "labels"), "doc_id", "quality"))
    retained_ids = {doc.doc_id for doc in filtered}
    assert (
        sum((doc_id in retained_ids) != label for doc_id, label in quality.items()) <= 2
    )
    assert (
        len(raw)
        > len(filtered)
        > len(deduped)
        == len({doc.text for doc in deduped})
        > len(decontaminated)
    )

    benchmark_texts = [
        item.text for item in queries.load(spark, odd_corpus, "benchmark").collect()
    ]
    assert set(decontaminated) == {
        doc
        for doc in deduped
        if not any(text in (doc.text or "") for text in benchmark_texts)
    }

    docs_with_secrets = {
        doc for doc in decontaminated if re.search('token = "[0-9a-f]', doc.text or "")
    }
    assert (
        docs_with_secrets
        and set(decontaminated) - set(masked) == docs_with_secrets
        and len(masked) == len(decontaminated)
    )
    assert all(
        doc.n_chars == len(doc.text) for doc in set(masked) - set(decontaminated)
    )
    assert {segment.doc_id for segment in segments} == {doc.doc_id for doc in masked}


def test_pipeline_handles_empty_tables(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
