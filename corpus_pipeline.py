"""Build a training sequence packing plan from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the previous stage's output documents, and the input table directory.
"""

import argparse
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import files
from cartlens.llm.jobs import MIN_QUALITY, fit_balanced_mixture, load_word_encoder
from cartlens.llm.line_quality import filter_by_quality, fit_line_model
from cartlens.llm.mixing import resample
from cartlens.llm.near_duplicates import drop_near_duplicates
from cartlens.llm.packing import pack_documents
from cartlens.llm.personal_data import redact_personal_data
from cartlens.llm.span_examples import standard_tagger
from cartlens.llm.tables import read_corpus_table
from cartlens.session import build_session
from cartlens.sources.tables import compute_table_fingerprint
from cartlens.workspace import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled tables and drop low-quality, null and empty documents."""
    model = fit_line_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return filter_by_quality(docs, model, MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents linked by 80% five-word shingle overlap, keeping one row per cluster (the lowest ID)."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_personal_data(docs, standard_tagger())
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages and sources to match the target weights. No rows are upsampled."""
    return resample(docs, fit_balanced_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return pack_documents(docs, load_word_encoder())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def _bind_output_dir_to_input(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> None:
    """Record or verify the input fingerprints so that stage outputs from a different corpus are never reused."""
    fingerprints = json.dumps(
        {
            name: compute_table_fingerprint(spark, sf_dir, name)
            for name in ("documents", "labels")
        }
    ).encode()
    if not files.exists(spark, path := f"{output_dir}/_inputs.json"):
        files.create(spark, path, fingerprints)
    elif files.read_bytes(spark, path) != fingerprints:
        raise ValueError(
            f"{output_dir} was begun on other input files than {sf_dir} now holds. Name a new folder."
        )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet, and return the final stage's output.

    A stage's directory is committed only once complete, so an interrupted run resumes with the same ``output_dir``.
    Resuming raises ``ValueError`` if the input files have changed. Nulls, duplicates and extra columns are handled
    as documented by each operator. Empty input produces empty output.
    """
    if output_dir:
        _bind_output_dir_to_input(spark, sf_dir, output_dir)
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, path := f"{base_dir}/{name}"):
            stage(spark, docs, sf_dir).write.parquet(
                staging_path := files.make_staging_path(path)
            )
            files.commit_staged_path(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs


def build_funnel_report(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Count documents and characters per source for a completed run's input and each stage before packing."""
    tables = {"input": read_corpus_table(spark, sf_dir, "documents")}
    tables |= {
        name: spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[:-1]
    }
    stage_dfs = [
        docs.select(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), "source", "n_chars"
        )
        for step, (name, docs) in enumerate(tables.items())
    ]
    size_aggs = F.count("*").alias("n_documents"), F.sum("n_chars").alias("n_chars")
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("source", "step", "stage")
        .agg(*size_aggs)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where each stage gets a subfolder")
    chosen = parser.parse_args()
    session = build_session()
    run(session, chosen.data_dir, chosen.output_dir)
    build_funnel_report(session, chosen.data_dir, chosen.output_dir).orderBy(
        "source", "step"
    ).show(200)
