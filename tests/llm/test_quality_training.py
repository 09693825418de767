"""Tests for training data selection in the quality stage."""

import zlib

import pyarrow as pa

import corpus_pipeline
from chartspark.llm import quality
from tests.llm.support import documents, prose, write_corpus
from tests.support import assert_rows_equal, to_multiset


def test_quality_stage_uses_full_training_split(spark, tmp_path, monkeypatch):
    ids = range(8400)
    # The low-quality texts are synthetic test data.
    texts = [prose(n, 12) if n % 50 else f"$$$ {n} !!! ###" for n in ids]
    data_dir = write_corpus(
        tmp_path / "corpus",
        documents=pa.table({"doc_id": ids, "text": texts}),
        labels=pa.table({"doc_id": ids, "quality": [int(n % 50 > 0) for n in ids]}),
    )
    training_ids = set()
    calibration_ids = set()
    original_fit = quality.fit_ranker
    original_calibrate = quality.calibrate

    def fit_spy(docs_df, preferences_df):
        training_ids.update(*to_multiset(preferences_df))
        return original_fit(docs_df, preferences_df)

    def calibrate_spy(ranker, reference_df):
        calibration_ids.update(*to_multiset(reference_df.select("doc_id")))
        return original_calibrate(ranker, reference_df)

    monkeypatch.setattr(quality, "fit_ranker", fit_spy)
    monkeypatch.setattr(quality, "calibrate", calibrate_spy)
    filtered_df = corpus_pipeline.drop_low_quality(
        spark, documents(spark, enumerate(texts[:2])), data_dir
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,)])
    assert (
        training_ids
        == calibration_ids
        == {n for n in ids if zlib.crc32(str(n).encode()) % 3 != 1}
    )
