"""Convert raw documents to training tokens: ``python corpus_pipeline.py --data FOLDER --out FOLDER``.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. Results
are written to Parquet and read back, so losing an executor never forces an earlier stage to rerun.

All stages but the last preserve their input columns, and those that may modify the text update
``n_chars``. Null text is treated as empty but stays null, duplicate rows count as near duplicates,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, sha2

from avaluo.llm.bpe import with_token_ids
from avaluo.llm.decontamination import decontaminate
from avaluo.llm.jobs import (
    read_corpus_table,
    default_tokenizer_path,
    train_quality_model,
)
from avaluo.llm.personal_data import fit_personal_data, mask_personal_data
from avaluo.llm.quality import drop_low_quality
from avaluo.llm.simhash import drop_near_duplicates
from avaluo.session import build_session
from avaluo.sources.storage import make_unique_path


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    char_count = length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(char_count, "n_chars"))


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``data_dir``."""
    return drop_low_quality(docs, train_quality_model(spark, data_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, linked within 2 bits)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages matching the benchmark in ``data_dir``; drop mostly contaminated documents."""
    return _update_char_counts(
        decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def mask_personal_spans(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII spans with their entity type, using a model fitted on these documents."""
    return _update_char_counts(mask_personal_data(docs, fit_personal_data(docs)))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its packed ``token_ids`` and add SHA-256 digests for verification."""
    encoded_df = with_token_ids(docs, default_tokenizer_path(), decode=True)
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("text", "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal_spans),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all ``STAGES``, write each result to ``out_dir/<stage name>`` and return the last one.

    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Nothing is overwritten.
    """
    out_dir = out_dir or make_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Filter, clean and tokenize a corpus.")
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the result of each stage"
    )
    options = parser.parse_args()
    tokens = run(build_session("corpus pipeline"), options.data, options.out)
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
