"""The whole corpus job on small tables. All texts are made up for the test."""

import random

import corpus_pipeline


def test_pipeline_encodes_what_its_stages_keep(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = [f"word{i}" for i in range(400)]
    prose = lambda: " ".join(rng.choices(vocabulary, k=120)) + "."
    texts = [prose() for _ in range(80)]
    copied, gap = texts[0], texts[1] + " " * 1_200_000 + texts[2]
    texts += [copied] * 5 + [gap, None, ""] + ["# $ % & # $ % &"] * 20
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 86), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text", "intact", "token_ids").collect()
    ids = {r["doc_id"] for r in found}
    assert all(r["intact"] for r in found) and len(ids & set(range(80))) > 40
    assert not ids & set(range(88, len(texts)))
    assert len({r["doc_id"] for r in found if r["text"] == copied}) <= 1
