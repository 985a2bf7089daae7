import random

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from cartlens.llm.tables import in_fold, sample_labelled_texts
from cartlens.llm.text import Parts, iter_text_slices, utf8_bytes, with_text_columns
from cartlens.workspace import create_small_dataframe
from tests.llm.corpus import documents, split_words
from tests.support import assert_rows


def test_words_are_split_on_ascii_whitespace():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab é\t\n\x0b\x0c\r\x1c ", k=rng.randrange(12)))
        for _ in range(500)
    ]
    tokens = Parts.words(pa.array(texts))
    expected = [(i, word) for i, text in enumerate(texts) for word in split_words(text)]
    assert (
        list(zip(tokens.owners, tokens.distinct.take(tokens.ids).to_pylist()))
        == expected
    )


def test_slices_preserve_text_boundaries(monkeypatch):
    monkeypatch.setattr("cartlens.llm.text.SLICE_BYTES", 4)
    slices = list(iter_text_slices(pa.array(["ab", "", "cdefghijk", "l", "é"])))
    assert [bytes(utf8_bytes(text_slice)[0]).decode() for text_slice in slices] == [
        "abcdefghijk",
        "l",
        "é",
    ]


def test_handles_invalid_utf8_and_task_retry(spark):
    def count_words(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost once")
        return [np.array([len(text.split()) for text in texts.to_pylist()])]

    # These synthetic bytes are not valid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF20C3")).cast("string").alias("text")
    )
    assert_rows(
        with_text_columns(invalid_df, count_words, "n bigint").select("n"), [(2,)]
    )


def test_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        [(doc_id, "x" * (1000 if doc_id % 10 else 30_000)) for doc_id in range(400)],
    )
    labels_df = docs_df.select("doc_id", F.lit(1).alias("good"))
    assert sample_labelled_texts(docs_df, labels_df, "good", 50, 10**9, 1).count() == 50
    sample_df = sample_labelled_texts(docs_df, labels_df, "good", 50, 20_500, 1)
    assert [len(row.text) for row in sample_df.collect()] == [1000] * 20
    assert_rows(
        sample_labelled_texts(
            docs_df.repartition(7), labels_df.repartition(2), "good", 50, 20_500, 1
        ),
        sample_df,
    )


def test_sample_drops_invalid_labels_and_deduplicates_by_id(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_small_dataframe(
        spark,
        [(1, 0), (1, 1), (2, 1), (3, None), (4, 7), (None, 1), (5, 1)],
        "doc_id long, good int",
    )
    assert_rows(
        sample_labelled_texts(docs_df, labels_df, "good", 10, 100, 1).drop("draw"),
        [(1, "a")],
    )


def test_folds_are_assigned_by_crc32_of_id_string(spark):
    # The CRC-32 of "1" is 2212294583, and that of "2" is 450215437.
    folds_df = documents(spark, [(1, ""), (2, ""), (None, "")]).select(
        "doc_id", in_fold(1, 3)
    )
    assert_rows(folds_df, [(1, False), (2, True), (None, False)])
