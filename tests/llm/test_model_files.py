import shutil

import numpy as np
import pytest

from cartlens.llm import jobs
from cartlens.llm.line_quality import LineModel
from cartlens.llm.model_files import load_model, save_model
from cartlens.llm.span_examples import standard_tagger
from cartlens.llm.span_tagger import SpanTagger
from tests.support import assert_rows, get_data_dir


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.toxicity_scores, jobs.rule_verdicts]
)
def test_saved_model_matches_fresh_fit_on_unlabelled_data(spark, tmp_path, job):
    job(spark, get_data_dir("0.001"), model_dir=f"{tmp_path}/models")
    shutil.copy(f"{get_data_dir('0.001')}/documents.parquet", tmp_path)
    assert_rows(
        job(spark, str(tmp_path), model_dir=f"{tmp_path}/models"),
        job(spark, get_data_dir("0.001")),
    )


def test_saved_tagger_finds_same_spans(spark, tmp_path):
    save_model(spark, standard_tagger(), path := f"{tmp_path}/tagger.npz")
    # This email address is synthetic.
    passages = ["Write to jo [at] example [dot] com today."]
    assert (
        load_model(spark, SpanTagger, path).tag(passages)
        == standard_tagger().tag(passages)
        != [[]]
    )


def test_save_model_does_not_overwrite_existing_file(spark, tmp_path):
    save_model(
        spark, LineModel(np.ones(2), settled=False), path := f"{tmp_path}/model.npz"
    )
    with pytest.raises(FileExistsError):
        save_model(spark, LineModel(np.zeros(2)), path)
    assert load_model(spark, LineModel, path).settled is False
