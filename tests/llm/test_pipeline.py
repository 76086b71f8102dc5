"""The stages from documents to tokens on small documents made up for the test, odd rows included."""

import random

import pytest
import sentencepiece

import corpus_pipeline as pipeline
from corsia.llm.jobs import piece_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """A folder with documents and labels, and the texts by id."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklm", k=draw.randint(3, 8))) for _ in range(600)]
    texts = {i: " ".join(draw.choices(words, k=90)) for i in range(30)}
    texts |= {30: texts[3], 31: texts[3].upper(), 32: None, 33: "", 34: "too short", 35: f"{texts[4]} write to ann.lee@mail.test"}
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 2}", len(t or ""), "clash") for i, t in texts.items()]
    rows += [rows[7], (None, texts[8] + " z" * 30, None, "s1", None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_each_stage_works_on_what_the_one_before_kept(spark, data):
    folder, texts = data
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    good = pipeline.quality_rules(spark, docs, folder)
    kept = [r["doc_id"] for r in good.collect() if r["doc_id"] is not None]
    assert good.columns == columns and set(texts) - set(kept) == {32, 33, 34} and kept.count(7) == 2
    single = pipeline.near_duplicate_removal(spark, good, folder)
    ids = sorted(r["doc_id"] for r in single.collect() if r["doc_id"] is not None)
    assert single.columns == columns and len(ids) == len(set(ids)) and set(range(30)) <= set(ids) and not {30, 31} & set(ids)
    safe = pipeline.personal_data(spark, good, folder)
    changed = {r["doc_id"]: r for r in safe.collect()}
    assert safe.columns == columns and "ann.lee" not in changed[35]["text"] and changed[5]["text"] == texts[5]
    mixed = pipeline.source_mix(spark, single, folder)
    assert mixed.columns == columns and all(r["n_chars"] == len(r["text"]) for r in mixed.collect())


def test_the_whole_run_gives_tokens(spark, data):
    folder, texts = data
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    rows = pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} <= set(texts) - {30, 31, 32, 33, 34} | {None}
    assert rows and all(library.decode(r["ids"]) and len(r["ids"]) == len(r["ends"]) for r in rows)


def test_no_documents_pass_through_every_stage(spark, data):
    folder, _ = data
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
