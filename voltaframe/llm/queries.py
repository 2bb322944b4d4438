"""The corpus operators applied to the tables of a data folder.

Every query takes ``(spark, data_dir)``, reads whole tables and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm import (
    bpe,
    contamination,
    language_codes,
    license_scan,
    main_text,
    page_archive,
    phrases,
    quality_ranking,
    quality_rules,
    repeated_windows,
    url_filter,
    whitening,
)
from voltaframe.llm import near_duplicates as duplicates
from voltaframe.sources.tables import load_table
from voltaframe.storage import new_run_folder


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and texts of the documents."""
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in a tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    return bpe.encode_texts(texts(spark, data_dir), tokenizer_file(), decoded="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a benchmark passage, and from which items."""
    found = contamination.find_contamination(
        texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to earlier documents, and a digest of what it keeps."""
    cut = repeated_windows.remove_repeated_windows(texts(spark, data_dir))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def _remainder(parts: int):
    """The remainder that assigns a document to the held-out rows or to the others."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document from a model fitted on labelled rows that are not held out."""
    docs = texts(spark, data_dir)
    labels = load_table(spark, data_dir, "labels").filter(_remainder(5) != 0)
    model = quality_ranking.train(docs, labels)
    return quality_ranking.score_quality(docs, model).select(
        "doc_id",
        (_remainder(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= quality_ranking.CUT_SCORE).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document from a model fitted on rows that are not held out."""
    docs = load_table(spark, data_dir, "documents")
    model = language_codes.train(docs.filter(_remainder(3) != 1))
    return language_codes.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names a licence, and which licences its notices cover."""
    found = license_scan.scan_licenses(texts(spark, data_dir))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.coverage", "notices.coverage")), F.lit(0.0)).alias("score"),
        "notices",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    docs = texts(spark, data_dir)
    rules = quality_rules.character_rules()
    verdict = quality_rules.passes(rules, quality_rules.order_rules(docs, rules))
    measured = quality_rules.text_measures(docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        *(c for c in measured.columns if c != "text"),
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(verdict).alias("kept"),
    )


URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# Without labelled URLs, hosts with one of these words are the blocked examples to learn from.
UNWANTED_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def url_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Host, path and verdict of each page's URL, by rule or else by the learned model.

    ``labelled`` has a ``url`` and whether it is ``blocked``.
    """
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    if labelled is None:
        unwanted = F.col("host").rlike(rf"\b({'|'.join(UNWANTED_HOST_WORDS)})\b")
        labelled = url_filter.with_parts(pages).select("url", unwanted.alias("blocked"))
    return url_filter.judge_urls(pages, labelled, URL_RULES).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document, named by its smallest document id."""
    return duplicates.near_duplicate_classes(texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the pages to a WARC archive and return the records that it holds."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    folder = folder or new_run_folder(spark, "page_archive")
    page_archive.write_archive(pages, folder)
    return page_archive.read_archive(spark, folder, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the leading components of all embeddings, with unit variance."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    numbers = lambda values, kind: F.array(*(F.lit(v) for v in values.tolist())).cast(f"array<{kind}>")
    apart = F.zip_with("steps", numbers(model.sums, "bigint"), lambda x, s: F.lit(model.n) * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    rows = whitening.whiten(vectors, model).filter("whitened is not null").select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(numbers(model.explained, "double"), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading collocations of two and three words in each language."""
    found = phrases.mine_phrases(load_table(spark, data_dir, "documents").select("lang", "text"))
    return found.select(
        F.col("group").alias("lang"),
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        F.col("n").alias("a"),
        "l",
        "r",
        F.col("total").alias("n"),
        "score",
    )
