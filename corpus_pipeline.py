"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on everything the stage before it
kept and returns the columns of ``documents``; the last one returns tokens. ``run``
writes every stage as Parquet under the session's shared checkpoint folder and reads
it back, so a lost executor or a stopped driver costs at most the stage it happens in.

Rows with null or empty texts are rejected by the quality model or pass through
unchanged; extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm import bpe, contamination, near_duplicates, quality_ranking, repeated_windows
from voltaframe.llm.queries import tokenizer_file
from voltaframe.sources.tables import load_table
from voltaframe.storage import is_complete_output, list_children, new_run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(rows: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` counted anew."""
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model, fitted on all labels, rejects."""
    model = quality_ranking.train(docs, load_table(spark, data_dir, "labels"))
    scored = quality_ranking.score_quality(docs.select(*COLUMNS), model)
    return scored.filter(F.col("score") >= quality_ranking.CUT_SCORE).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    An id names one document: where its row is repeated, all or none of the rows stay.
    """
    classes = near_duplicates.near_duplicate_classes(docs)
    copies = classes.filter(F.col("class_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop what has nothing of its own."""
    cut = repeated_windows.remove_repeated_windows(docs.select(*COLUMNS))
    return _documents(cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages; drop documents that hold nothing else."""
    found = contamination.find_contamination(docs.select(*COLUMNS), load_table(spark, data_dir, "benchmark"))
    whole = (F.size("hit_spans") == 1) & (F.col("hit_spans")[0]["end"] - F.col("hit_spans")[0]["start"] == F.col("n_words"))
    return _documents(contamination.remove_spans(found.filter(~F.coalesce(whole, F.lit(False)))))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text (packed as little-endian unsigned 32-bit integers), their
    number, and whether they decode to the text again."""
    rows = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode_texts(rows, tokenizer_file(), decoded="decoded").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Given the ``folder`` of a stopped run over the same tables, its finished stages are
    read and the others follow. What an unfinished stage left there is not used.
    """
    docs, folder = load_table(spark, data_dir, "documents"), folder or new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        tries = [f"{folder}/{c}" for c in list_children(spark, folder) if c.startswith(f"{name}-")]
        output = next((path for path in tries if is_complete_output(spark, path)), None)
        if output is None:
            output = f"{folder}/{name}-{len(tries)}"
            stage(spark, docs, data_dir).write.parquet(output)
        docs = spark.read.parquet(output)
    return docs
