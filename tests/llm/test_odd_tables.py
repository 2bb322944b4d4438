"""Every text operator on empty tables, repeated rows, nulls and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltaframe.llm import (
    bpe,
    contamination,
    language_codes,
    license_scan,
    main_text,
    near_duplicates,
    quality_ranking,
    quality_rules,
    repeated_windows,
    url_filter,
)
from voltaframe.llm.queries import URL_RULES, tokenizer_file

# Names that the operators use for columns of their own.
CLASHING = ["id", "print", "marks", "bands", "unit", "table", "key", "score", "root", "features", "n_words", "token_ids", "host"]

# Made-up rows: nulls, no words, a repeated row and a text twice.
ROWS = [(1, None), (2, ""), (3, "..."), (4, "the mit license"), (4, "the mit license"), (5, "the mit license"), (None, "a b")]


def _labelled(docs):
    return docs.select("url", F.lit(False).alias("blocked")).limit(0)


OPERATORS = {
    "near_duplicates": near_duplicates.near_duplicate_classes,
    "repeated_windows": repeated_windows.remove_repeated_windows,
    "contamination": lambda docs: contamination.find_contamination(
        docs, docs.select(F.col("doc_id").cast("string").alias("item_id"), "text")
    ),
    "tokens": lambda docs: bpe.encode_texts(docs, tokenizer_file()),
    "licences": license_scan.scan_licenses,
    "quality": lambda docs: quality_ranking.score_quality(
        docs, quality_ranking.train(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    ),
    "language": lambda docs: language_codes.identify_language(docs, language_codes.train(docs)),
    "rules": lambda docs: quality_rules.text_measures(docs).withColumn(
        "kept", quality_rules.passes(r := quality_rules.character_rules(), quality_rules.order_rules(docs, r))
    ),
    "urls": lambda docs: url_filter.judge_urls(docs, _labelled(docs), URL_RULES),
    "pages": main_text.extract_main_text,
}


@pytest.mark.parametrize("rows", [[], ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_each_row_has_one_result(spark, name, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({"url": F.col("text"), "html": F.col("text"), "lang": F.lit("en")})
    docs = docs.withColumns({c: F.lit("extra") for c in CLASHING})
    if name == "pages":
        docs = docs.drop("text")
    got = OPERATORS[name](docs).collect()
    assert len(got) == len(rows)
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)


@pytest.mark.parametrize("rows", [[], ROWS], ids=["empty", "odd"])
def test_pipeline_ends_with_tokens(spark, workdir, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").filter("doc_id is not null")
    docs = docs.select("*", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.withColumn("id", F.lit("extra")).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([("1", None)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    out = corpus_pipeline.run(spark, workdir)
    # Document 5 is a copy of 4, whose row is there twice and stays so.
    assert [r.doc_id for r in out.orderBy("doc_id").collect() if r.n_tokens] == ([3, 4, 4] if rows else [])
    assert out.filter("not decodes").isEmpty()
