"""Pipeline integration tests, plus operator tests for empty tables and column name collisions."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartspark.llm import (
    decontamination,
    embeddings,
    licenses,
    likelihood,
    packing,
    queries,
    simhash,
    url_filters,
    warc,
)
from chartspark.llm.__main__ import main
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    insulting,
    junk,
    make_labelled_corpus,
    prose,
    write_corpus,
)
from tests.llm.test_likelihood import VOCABULARY
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_url_filters import compile_rules
from tests.support import assert_rows_equal, to_multiset, make_df, submit_jobs, settings

BENCHMARK_ITEM = prose(5000, 40)
BAD_DOCS_BY_STAGE = {
    "toxicity": [(1001, insulting(1001))],
    "quality": [(1002, junk(1002))],
    "near_duplicates": [(1003, prose(1)), (1005, f"{prose(1004, 3000)} Kalo.")],
    "decontamination": [(1006, f"{prose(1006)} {BENCHMARK_ITEM} {prose(1007)}")],
}
CLEAN_DOCS = [(1, prose(1)), (1004, prose(1004, 3000))]
ALL_BAD_DOCS = [row for rows in BAD_DOCS_BY_STAGE.values() for row in rows]
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row id node serial word count shard result split digest key a.b `odd`".split()
)
RESULT_COLUMNS = "score toxic kept strength matches fingerprint length offset".split()
QUERIES = [*queries.QUERIES, corpus_pipeline.run]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    tables = make_labelled_corpus()
    extra_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*ALL_BAD_DOCS, CLEAN_DOCS[1]]
    ]
    extra_docs = pa.Table.from_pylist(extra_docs, tables["documents"].schema)
    tables["documents"] = pa.concat_tables([tables["documents"], extra_docs])
    benchmark = pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), benchmark=benchmark, **tables
    )


def with_literal_columns(df, names):
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def test_only_clean_documents_are_packed(spark, corpus_dir):
    labels = make_labelled_corpus()["labels"].to_pylist()
    clean_ids = [row["doc_id"] for row in labels if row["quality"] and not row["toxic"]]
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert_rows_equal(
        packed_df.filter("start = 0").select("doc_id"),
        [(n,) for n in (*clean_ids, 1004)],
    )
    assert_rows_equal(
        packing.assemble_sequences(packed_df, pad_id=0).agg(
            F.sum("n_tokens").alias("tokens")
        ),
        packed_df.filter("start = 0").agg(F.sum("doc_tokens").alias("tokens")),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_drops_targeted_rows_and_preserves_the_rest(
    spark, corpus_dir, name, stage
):
    rows = CLEAN_DOCS + ALL_BAD_DOCS + EDGE_CASE_DOCS
    docs_df = with_literal_columns(
        make_df(spark, DOCS_SCHEMA, rows), CONFLICTING_COLUMNS + RESULT_COLUMNS
    )
    result = stage(spark, docs_df, corpus_dir).toArrow()
    assert result.schema.names == docs_df.columns
    assert to_multiset(result) <= to_multiset(docs_df)
    regular_docs = set(CLEAN_DOCS + ALL_BAD_DOCS)
    assert regular_docs - set(to_multiset(result, "doc_id", "text")) == set(
        BAD_DOCS_BY_STAGE[name]
    )

    blank_docs = [*EDGE_CASE_DOCS[:3], (None, None)]
    duplicate_doc = EDGE_CASE_DOCS[7]
    counts = to_multiset(result, "doc_id", "text")
    expected = {"quality": (0, 2), "near_duplicates": (1, 1)}.get(name, (4, 2))
    assert (sum(counts[row] for row in blank_docs), counts[duplicate_doc]) == expected


def test_pack_stage_includes_all_edge_case_rows(spark, corpus_dir):
    docs_df = with_literal_columns(
        make_df(spark, DOCS_SCHEMA, EDGE_CASE_DOCS),
        CONFLICTING_COLUMNS + RESULT_COLUMNS,
    )
    first_pieces_df = corpus_pipeline.pack(spark, docs_df, corpus_dir).filter(
        "start = 0"
    )
    assert_rows_equal(
        first_pieces_df.selectExpr("doc_id", "doc_tokens = 1"),
        [(n, not t) for n, t in EDGE_CASE_DOCS],
    )


def test_failed_run_resumes_after_last_completed_stage(spark, corpus_dir, tmp_path):
    input_counts = []

    def keep_first_half(spark, docs_df, data_dir):
        input_counts.append(docs_df.count())
        injected_failure = F.assert_true(
            F.lit(len(input_counts) != 2) | (F.col("doc_id") < 0),
            "Stopped by the test.",
        )
        return docs_df.filter(
            (F.col("doc_id") < input_counts[-1] // 2) & injected_failure.isNull()
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", keep_first_half), ("second", keep_first_half)],
        )
        with pytest.raises(Exception, match="Stopped by the test"):
            corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
        for _ in range(2):
            assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == 91
    assert input_counts == [366, 183, 183]


def test_operators_preserve_extra_columns(spark, tmp_path):
    base_schema = (
        "doc_id long, text string, vec_id long, embedding array<float>, label int"
    )
    df = make_df(spark, f"{base_schema}, page_id long, url string, html string", [])
    rows = [
        (n, prose(n), n, [1.0, n], 0, n, "http://a.example/", "<p>") for n in range(3)
    ]
    df = make_df(spark, df.schema.toDDL(), [*rows, (None,) * 8])
    df = with_literal_columns(df, CONFLICTING_COLUMNS + RESULT_COLUMNS)
    benchmark_df = df.withColumnRenamed("doc_id", "item_id")
    operators = [
        partial(simhash.near_duplicates, df),
        partial(embeddings.near_duplicates, df),
        partial(likelihood.score_documents, df, VOCABULARY),
        partial(licenses.scan_licenses, df),
        partial(decontamination.find_contamination, df, benchmark_df),
        partial(
            url_filters.judge_urls,
            df,
            compile_rules(spark, [("block", "example", "/")]),
        ),
        lambda: packing.pack_pieces(packing.chunk_documents(df, tokenizer_path(), 1)),
    ]
    for future in submit_jobs(dict(enumerate(operators))).values():
        table = future.result().toArrow()
        assert len(set(table.schema.names)) == table.num_columns
        assert to_multiset(table, *CONFLICTING_COLUMNS) == {
            tuple(CONFLICTING_COLUMNS): 4
        }
    assert warc.write_archives(df, str(tmp_path)) == 4


@pytest.fixture(scope="module")
def empty_results(spark, sample_dir, tmp_path_factory):
    table_names = ("documents", "labels", "benchmark", "embeddings", "pages")
    tables = {
        name: queries.read(spark, sample_dir, name).limit(0).toArrow()
        for name in table_names
    }
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"), **tables)

    def count_rows(query):
        return query(spark, data_dir).toArrow().num_rows

    return submit_jobs({query: partial(count_rows, query) for query in QUERIES})


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(empty_results, query):
    assert empty_results[query].result() == 0


def test_cli_writes_query_result(spark, corpus_dir, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data-dir",
            corpus_dir,
            "--output",
            f"{tmp_path}/found",
        ]
    )
    contaminated_df = spark.read.parquet(f"{tmp_path}/found").filter("contaminated")
    assert_rows_equal(contaminated_df.select("doc_id"), [(1006,)])


@pytest.mark.parametrize(("own", "expected"), [(None, "2m"), ("48m", "48m")])
def test_arrow_batch_limit_is_set_unless_already_configured(spark, own, expected):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {config_key: own or "1"}):
        if own is None:
            spark.conf.unset(config_key)
        licenses.scan_licenses(make_df(spark, DOCS_SCHEMA, []))
        assert spark.conf.get(config_key) == expected
