"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlake.llm import queries
from postlake.llm.__main__ import main
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    assert_matches_sql,
    collect_sorted_by_id,
    make_edge_case_documents,
    generate_text,
)

ITEM_TEXT = generate_text("item", 30)
GOOD_TEXT = generate_text("good", 200)

# Synthetic edge cases; the email address is also fake.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\n\n",
    "MIT License, MİT License, mit\n-license; General_Public-LICENSE apache license mit license",
    "a b c d e a b c d e a b c d e\nx\nx\n\n\nx \n😀 #$%",
    GOOD_TEXT,
    GOOD_TEXT,
    GOOD_TEXT + " one more",
    f"{generate_text('leak', 100)} {ITEM_TEXT}",
    f"{generate_text('mail', 100)} jo@example.org",
]
EDGE_CASE_HTML = [
    None,
    "",
    "é" * 49,
    "é" * 49,
    "é" * 50,
    "é" * 50,
    "x" * 99,
    "x" * 99,
    "é" * 50,
]

PER_DOCUMENT_QUERIES = [
    query for query in queries.ALL if query is not queries.warc_captures
]
QUERY_SQL_PAIRS = [
    (queries.warc_captures, queries.ARCHIVED_PAGES_SQL),
    (queries.license_scan, queries.LICENSE_FAMILY_PLACES_SQL),
    (queries.quality_verdicts, queries.TEXT_COUNTS_SQL),
]


def write_corpus(spark, output_dir, rows=None):
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [
                (n, text, text and "aa", None, None)
                for n, text in enumerate(EDGE_CASE_TEXTS)
            ],
        ),
        "pages": (
            "page_id long, url string, html string",
            [(-n, None, html) for n, html in enumerate(EDGE_CASE_HTML)],
        ),
        "benchmark": ("item_id long, text string", [(1, ITEM_TEXT), (None, None)]),
        "labels": (
            "doc_id long, quality int, toxic int",
            [(0, 1, 1), (4, None, None), (5, 1, 0), (9, 1, 0)],
        ),
    }
    for name, (schema, records) in tables.items():
        spark.createDataFrame(records[:rows], schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), rows=0)


@pytest.mark.parametrize(
    "query, statement",
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_queries_match_reference_sql(spark, corpus, awkward_dir, query, statement):
    for data_dir in (corpus.folder, awkward_dir):
        assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_document(spark, awkward_dir, query):
    doc_ids = [row.doc_id for row in collect_sorted_by_id(query(spark, awkward_dir))]
    assert doc_ids == list(range(len(EDGE_CASE_TEXTS)))


@pytest.mark.parametrize("query", [*queries.ALL, corpus_pipeline.run])
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_language_id_accuracy_on_held_out_data(spark, corpus):
    held_out_df = queries.language_id(spark, corpus.folder).filter("held_out")
    assert (
        fraction_matching(
            held_out_df.join(corpus.documents, "doc_id"), "lang_pred = lang"
        )
        > 0.97
    )


def test_toxicity_accuracy_on_held_out_data(spark, corpus):
    held_out_df = queries.toxicity_scores(spark, corpus.folder).filter("held_out")
    assert (
        fraction_matching(
            held_out_df.join(corpus.labelled, "doc_id"), "predicted = toxic"
        )
        > 0.96
    )


def test_quality_verdicts_match_labels(spark, corpus):
    quality_df = queries.quality_verdicts(spark, corpus.folder).filter(
        "NOT base_failed"
    )
    assert (
        fraction_matching(
            quality_df.join(corpus.labelled, "doc_id"), "kept = (quality = 1)"
        )
        > 0.99
    )


def test_pipeline_applies_every_stage(spark, awkward_dir):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, awkward_dir))

    assert [row.doc_id for row in rows] == [3, 5, 9]
    assert "jo@example.org" not in rows[2].text and rows[2].n_chars == len(rows[2].text)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows(spark, awkward_dir, name, stage):
    docs = make_edge_case_documents(spark, GOOD_TEXT).withColumn(
        "n_replaced", F.lit("mine")
    )
    result_df = stage(spark, docs, awkward_dir)

    expected_count = {"quality_rules": 3, "near_duplicates": 6}.get(name, 7)
    assert len(assert_extra_columns_preserved(result_df)) == expected_count
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "mixing" or result_df.columns == docs.columns


def test_pipeline_balances_languages_in_sample_corpus(spark, corpus):
    tokens_by_lang = dict(
        corpus_pipeline.run(spark, corpus.folder)
        .groupBy("lang")
        .sum("n_tokens")
        .collect()
    )
    assert [
        count / sum(tokens_by_lang.values()) for count in tokens_by_lang.values()
    ] == pytest.approx([0.25] * 4, abs=0.05)


def test_cli_runs_query(spark, awkward_dir, tmp_path):
    main(["benchmark_leaks", awkward_dir, f"{tmp_path}/leaks"], spark)
    contaminated_df = spark.read.parquet(f"{tmp_path}/leaks").filter("contaminated")
    assert contaminated_df.select("doc_id", "items").collect() == [(8, "1")]


def test_predictions_ignore_held_out_labels_and_metadata_columns(
    spark, corpus, tmp_path
):
    def in_fold(fold, num_folds):
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
        )

    masked_columns = {
        "lang": F.when(~in_fold(0, 5), F.col("lang")),
        "source": F.lit("elsewhere"),
    }
    corpus.documents.withColumns(masked_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(in_fold(2, 4), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{corpus.folder}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    for query in (queries.language_id, queries.toxicity_scores):
        before, after = (
            collect_sorted_by_id(query(spark, data_dir))
            for data_dir in (corpus.folder, str(tmp_path))
        )
        assert [row.score for row in after] == pytest.approx(
            [row.score for row in before]
        )
