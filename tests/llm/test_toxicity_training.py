"""Tests for toxicity training data selection and for models too large to send to every task."""

import zlib

import pyarrow as pa
import pytest

import corpus_pipeline
from chartspark.llm import toxicity
from tests.llm.support import documents, insulting, prose, write_corpus
from tests.llm.test_classifiers import EXAMPLES_SCHEMA, reference_kneser_ney
from tests.support import assert_rows_equal, to_multiset, to_dicts, make_df


def test_toxicity_stage_uses_full_training_split(spark, tmp_path, monkeypatch):
    ids = range(2400)
    # The insults are synthetic test data.
    texts = [prose(n, 20) if n % 20 else insulting(n, 20) for n in ids]
    data_dir = write_corpus(
        tmp_path / "corpus",
        documents=pa.table({"doc_id": ids, "text": texts}),
        labels=pa.table({"doc_id": ids, "toxic": [int(n % 20 == 0) for n in ids]}),
    )
    training_ids = set()
    original_fit = toxicity.fit_toxicity

    def fit_spy(examples_df):
        training_ids.update(*to_multiset(examples_df.select("doc_id")))
        return original_fit(examples_df)

    monkeypatch.setattr(toxicity, "fit_toxicity", fit_spy)
    filtered_df = corpus_pipeline.drop_toxic(
        spark, documents(spark, enumerate(texts[:2])), data_dir
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,)])
    assert training_ids == {n for n in ids if zlib.crc32(str(n).encode()) % 5 != 0}


@pytest.mark.parametrize("grams_per_task", [0, 1000])
def test_stored_model_retains_all_ngrams(spark, monkeypatch, grams_per_task):
    monkeypatch.setattr(toxicity, "MAX_GRAMS_PER_TASK", grams_per_task)
    monkeypatch.setattr(
        toxicity, "tasks_for", lambda *_: spark.sparkContext.defaultParallelism + 1
    )
    # The insults are synthetic test data.
    rows = [(n, int(n < 20), insulting(n) if n < 20 else prose(n)) for n in range(70)]
    model = toxicity.fit_toxicity(make_df(spark, EXAMPLES_SCHEMA, rows))
    assert bool(grams_per_task) <= len(model.common) <= grams_per_task

    toxic_docs = [(1, insulting(0)), *[(None, insulting(100))] * 2]
    clean_docs = [(1, prose(101)), (2, "unheard words"), (3, ""), (4, None)]
    docs_df = documents(spark, [*toxic_docs, *clean_docs, (5, "unheard grumblefishes")])
    scored_df = toxicity.score_toxicity(docs_df, model)
    assert_rows_equal(scored_df.select(*docs_df.columns), docs_df)
    scored_rows = to_dicts(scored_df)
    flagged_docs = {(row["doc_id"], row["text"]) for row in scored_rows if row["toxic"]}
    assert flagged_docs >= set(toxic_docs) and flagged_docs.isdisjoint(clean_docs)
    for label, column in enumerate(("ordinary_loglik", "toxic_loglik")):
        expected = map(
            reference_kneser_ney(rows, label),
            (row["text"] or "" for row in scored_rows),
        )
        assert [row[column] for row in scored_rows] == pytest.approx(list(expected))
