"""Duplicate removal and learned quality, against plain computations. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import embedding_links, line_dedup, near_duplicates, quality_rules, rule_ensemble
from tarmac.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(1, 41)} == {0}
    assert {found[i] for i in range(101, 160)} == {100} and found[300] == 200


def test_signatures_agree_as_often_as_multisets_overlap():
    words = lambda k, text: " ".join(w + str(k) for w in text.split())
    one = "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 6
    two = one.replace("m n", "m1 n", 2)
    bag = lambda t: Counter(zip(*[t.split()[i:] for i in range(5)]))
    true = (bag(one) & bag(two)).total() / (bag(one) | bag(two)).total()
    agree = []
    for k in range(60):
        signature = near_duplicates.signatures(near_duplicates.Bags(pa.array([words(k, one), words(k, two)])))
        agree.append((signature[0] == signature[1]).mean())
    assert np.mean(agree) == pytest.approx(true, abs=0.02)


def _similar(a: str | None, b: str | None) -> bool:
    def bag(text):
        w = (text or "").split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))

    a, b = bag(a), bag(b)
    return 5 * (a & b).total() >= 4 * (a | b).total()


@pytest.mark.parametrize("pack, pieces", [(4, 0), (16, 500_000)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, pack, pieces):
    monkeypatch.setattr(near_duplicates, "PACK", pack)
    monkeypatch.setattr(near_duplicates, "BROADCAST_PIECES", pieces)
    rng = random.Random(3)
    texts = [None, "", " ", "short text", "short text"]
    for base in range(12):
        words = [f"w{base}x{i}" for i in range(80)]
        for _ in range(10):
            edited = list(words)
            for _ in range(rng.randrange(6)):
                edited[rng.randrange(80)] = f"e{rng.random()}"
            texts.append(" ".join(edited))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if _similar(texts[i], texts[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.duplicate_groups(documents).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert near_duplicates.without_near_duplicates(documents).count() == len(set(group))


def test_texts_apart_from_their_leader_still_meet_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PACK", 4)
    runs = lambda start: list(range(start, start + 100))
    # A chain: each set is similar to the next one only. No leader is given, so every link comes from the pieces.
    rows = [(i, 0, None, None, runs(10 * i)) for i in range(30)] + [(i, 1, 100, i == 100, runs(0)) for i in range(100, 130)]
    members = spark.createDataFrame(rows, "print long, cluster long, leader long, leads boolean, members array<bigint>")
    links = near_duplicates._similar_texts(members)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {found[i] for i in range(1, 30)} == {0} and {found[i] for i in range(101, 130)} == {100}


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.without_near_duplicates(empty).count() == 0
    assert line_dedup.without_repeated_lines(empty).count() == 0
    rows = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(None, "a b c d e f"), (2, None), (3, None)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.without_near_duplicates(rows).collect()) == [1, 2]


def test_lines_within_one_edit_of_an_earlier_line_go(spark):
    rows = [
        (1, "a b c d e f g h i j\nx y"),
        (2, "a b c d e f g X i j\na b c d e f g h i j k"),
        (3, "b c d e f g h i j\nq w e r t\nx y"),
        (4, None),
        (5, ""),
        (6, "q w e r t\nq w e r u"),
        (7, " a b c d e f g h i j \n\nzz"),
        (8, "a b c d e f g Y Z j"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as removed", "2 as row_key")
    kept = line_dedup.without_repeated_lines(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
        1: "a b c d e f g h i j\nx y", 2: "", 3: "q w e r t\nx y", 4: None, 5: "",
        6: "", 7: "\nzz", 8: "a b c d e f g Y Z j",
    }


@pytest.mark.parametrize("block", [1024, 16])
def test_embedding_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8))
    vectors = np.concatenate([c + rng.normal(scale=0.12, size=(15, 8)) for c in centres]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 8, 0), (903, [float("nan")] * 8, 1), (904, rows[0][1], None)]
    found = embedding_links.linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    found = {r["vec_id"]: r for r in found.collect()}
    links = {i: r["n_links"] for i, r in found.items()}
    usable = [(i, np.array(v, dtype=float) / np.linalg.norm(v), label) for i, v, label in rows[:-4]]
    for i, a, label in usable:
        assert links[i] == sum(a @ b >= 0.98 for j, b, other in usable if j != i and other == label)
    assert [links[i] for i in (901, 902, 903, 904)] == [0, 0, 0, 0]
    component = {i: i for i in found}
    for _ in usable:
        smallest = {
            i: min(component[j] for j, b, other in usable if j == i or (other == label and a @ b >= 0.98)) for i, a, label in usable
        }
        if all(component[i] == c for i, c in smallest.items()):
            break
        component |= smallest
    assert {i: (r["component_id"], r["kept"]) for i, r in found.items()} == {i: (c, c == i) for i, c in component.items()}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = [f"word{rng.randrange(5000)}" for _ in range(80)]
        junk = i % 5 == 0
        rows.append((i, " ".join(w + "$" if junk and rng.random() < 0.5 else w for w in words), int(not junk)))
    rows.append((600, None, None))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality")


def test_rules_find_the_junk_and_spare_the_rest(labelled):
    documents, labels = labelled
    statistics = quality_rules.text_statistics(documents).checkpoint()
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(statistics, labels).checkpoint())
    kept = {r[0] for r in statistics.where(quality_rules.as_decision_list(rules)).select("doc_id").collect()}
    assert rules and kept >= {i for i in range(600) if i % 5}
    assert not kept & {i for i in range(600) if i % 5 == 0}


def test_ensemble_separates_held_out_documents(labelled):
    scores = rule_ensemble.scored_documents(*labelled).collect()
    assert all(0 <= r["score"] <= 1 for r in scores)
    held = [r for r in scores if r["held_out"] and r["doc_id"] < 600]
    assert held and all(r["predicted"] == int(r["doc_id"] % 5 != 0) for r in held)


def test_without_labels_every_document_stays(labelled):
    documents, labels = labelled
    assert rule_ensemble.good_documents(documents, labels.where("quality = 5")).count() == documents.count()
