"""Each stage of the corpus pipeline by itself, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randint(0, 9999)}" for _ in range(n)]


@pytest.fixture()
def documents(spark):
    def make(texts: dict[int, str | None]):
        rows = [(i, t, "en", "web", len(t or ""), "extra") for i, t in texts.items()]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string")

    return make


def by_id(rows) -> dict[int, str | None]:
    assert rows.columns == pipeline.COLUMNS
    found = rows.collect()
    assert all((r.n_chars or 0) == len(r.text or "") for r in found)
    return {r.doc_id: r.text for r in found}


def test_rejected_documents_go(spark, documents, workdir):
    rng = random.Random(3)
    good = "the river runs past the old mill and children play near its banks every summer day".split()
    texts = {i: " ".join(rng.choices(good, k=80)) + "." if i % 2 else "".join(rng.choices("#$%&| x9", k=400)) for i in range(120)}
    labels = [(i, i % 2, 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    kept = by_id(pipeline.keep_good_documents(spark, documents(texts), workdir))
    assert kept == {i: t for i, t in texts.items() if i % 2}


def test_one_of_each_group_of_near_copies_stays(spark, documents, workdir):
    words = prose(1, 300)
    near = " ".join([*words[:150], "changed", *words[151:]])
    texts = {4: near, 2: " ".join(words), 9: " ".join(words), 5: " ".join(prose(2, 300)), 6: None, 7: ""}
    kept = by_id(pipeline.keep_one_of_near_copies(spark, documents(texts), workdir))
    assert {i: kept[i] for i in kept if i < 6} == {2: texts[2], 5: texts[5]}


def test_passages_of_earlier_documents_are_cut(spark, documents, workdir):
    shared, own = " ".join(prose(3, 60)), " ".join(prose(4, 40))
    texts = {1: f"first {shared}", 2: f"{own} {shared}", 3: shared, 4: own[:50], 5: None}
    kept = by_id(pipeline.cut_repeated_passages(spark, documents(texts), workdir))
    # The third document holds nothing of its own; the beginning of the fourth is too short to be a passage.
    assert {i: (t or "").strip() for i, t in kept.items()} == {1: texts[1], 2: own, 4: texts[4], 5: ""}


def test_benchmark_passages_are_cut(spark, documents, workdir):
    item, own = " ".join(prose(5, 30)), " ".join(prose(6, 40))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    texts = {1: f"{own} {item}", 2: item.upper(), 3: own, 4: None}
    kept = by_id(pipeline.cut_benchmark_passages(spark, documents(texts), workdir))
    assert {i: (t or "").strip() for i, t in kept.items()} == {1: own, 3: own, 4: ""}


def test_tokens_decode_to_the_text(spark, documents, workdir):
    rows = pipeline.encode_tokens(spark, documents({1: "Größe, two  words\n", 2: None, 3: ""}), workdir).collect()
    assert all(r.decodes and len(r.token_ids) == 4 * r.n_tokens for r in rows)
    assert {r.doc_id: r.n_tokens > 0 for r in rows} == {1: True, 2: False, 3: False}


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, documents, workdir, monkeypatch):
    documents({1: " ".join(prose(7, 40)), 2: None}).write.parquet(f"{workdir}/documents.parquet")
    calls = []

    def stage(name: str, stops: bool = False):
        def apply(spark, docs, data_dir):
            calls.append(name)
            if stops and calls.count(name) == 1:
                # The write fails after it has made its folder.
                return docs.selectExpr("raise_error('stopped') as text", "doc_id")
            return docs

        return name, apply

    monkeypatch.setattr(pipeline, "STAGES", [stage("first"), stage("second", stops=True), stage("third")])
    with pytest.raises(Exception, match="stopped"):
        pipeline.run(spark, workdir, f"{workdir}/run")
    assert pipeline.run(spark, workdir, f"{workdir}/run").count() == 2
    assert calls == ["first", "second", "second", "third"]
