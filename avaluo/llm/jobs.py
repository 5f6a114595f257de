"""Corpus jobs that each apply an operator to a full table in the data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text). Rows that a job marks ``held_out`` are excluded from model training.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from avaluo.llm.bpe import with_token_ids
from avaluo.llm.decontamination import with_contamination
from avaluo.llm.examples import in_fold
from avaluo.llm.languages import fit_languages, with_languages
from avaluo.llm.main_text import with_main_text
from avaluo.llm.personal_data import fit_personal_data, with_personal_data
from avaluo.llm.personal_rules import KINDS
from avaluo.llm.quality import QualityModel, fit_quality, with_quality
from avaluo.llm.simhash import cluster_near_duplicates
from avaluo.llm.toxicity import fit_toxicity, with_toxicity
from avaluo.operators.relational import ensure_min_partitions
from avaluo.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"

# (held-out fold, number of folds) for each model.
TOXICITY_FOLD = (0, 5)
LANGUAGE_FOLD = (1, 3)
QUALITY_FOLD = (1, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def default_tokenizer_path() -> str:
    """Return the path to the end-of-word BPE vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_held_out(fold: tuple[int, int]) -> Column:
    return in_fold("doc_id", *fold)


def _prediction_columns(score_col: str, fold: tuple[int, int]) -> list[Column]:
    return [
        _is_held_out(fold).alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= 0.5).cast("int").alias("predicted"),
    ]


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) detected in each document.

    ``spans`` lists every detection as ``kind:start:end``. The counts and ``base_sha256`` cover only
    spans that are certain from their format, so they do not change when the model is retrained.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("personal_data", lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    documents_df = read_corpus_table(spark, data_dir, "documents")
    certain_spans = F.filter("personal_data", lambda span: span["certain"])
    return with_personal_data(documents_df, fit_personal_data(documents_df)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in KINDS if kind.certain),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of its matched benchmark items."""
    documents_df = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents")
    )
    return with_contamination(
        documents_df, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out(TOXICITY_FOLD)
    )
    scored_df = with_toxicity(
        ensure_min_partitions(documents_df), fit_toxicity(documents_df, train_labels_df)
    )
    return scored_df.select(
        "doc_id", *_prediction_columns("toxicity", TOXICITY_FOLD), "evidence"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's dominant language, its share of the words, and language segments."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    model = fit_languages(documents_df.filter(~_is_held_out(LANGUAGE_FOLD)))
    return with_languages(ensure_min_partitions(documents_df), model).select(
        "doc_id",
        _is_held_out(LANGUAGE_FOLD).alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_share").alias("score"),
        "segments",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    documents_df = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents")
    )
    return with_token_ids(
        documents_df, tokenizer or default_tokenizer_path(), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out(QUALITY_FOLD)
    )
    return fit_quality(read_corpus_table(spark, data_dir, "documents"), train_labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    documents_df = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents")
    )
    scored_df = with_quality(documents_df, train_quality_model(spark, data_dir))
    return scored_df.select(
        "doc_id", *_prediction_columns("quality_score", QUALITY_FOLD)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = with_main_text(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
