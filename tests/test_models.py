import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.models import classify, forest
from tarmac.models.classify import TrainingConfig
from tarmac.models.encoding import fit_encoding
from tarmac.plans.inputs import modeling_rows

SMALL = TrainingConfig(forest_trees=12, forest_max_depth=6)


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return classify.prepare_training(modeling_rows(spark, small_dir), SMALL)


def test_split_and_weights(data):
    w = data.class_weights()
    n = data.n_train
    for c, k in data.class_counts.items():
        assert abs(w[c] * k - n / 2) < 1e-9
    assert data.split.where("is_test").count() + n == data.split.count()


def test_encoding_names_and_width(spark, data):
    enc = data.encoding
    names = enc.names()
    assert names[:7] == [f"num__{c}" for c in enc.numeric]
    row = enc.transform(data.train).select("features").first()
    assert row.features.size == len(names)


def test_unseen_and_rare_categories(spark):
    # Made-up training rows: 'A' frequent, 'B' rare, 'C' only at scoring time.
    train = spark.createDataFrame([("A", 1.0)] * 25 + [("B", 2.0)] * 3 + [(None, None)], "CAT string, X double")
    enc = fit_encoding(train, numeric=["X"], categorical=["CAT"], min_count=20)
    assert enc.names() == ["num__X", "cat__CAT_A", "cat__CAT_infrequent"]
    score = spark.createDataFrame([("A", 1.0), ("B", None), ("C", 2.0), (None, 1.0)], "CAT string, X double")
    vecs = [r.f for r in enc.transform(score).select(vector_to_array("features").alias("f")).collect()]
    assert [v[1:] for v in vecs] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [1.0, 0.0]]
    median = enc.medians["X"]
    assert median == 1.0 and vecs[1][0] == pytest.approx((median - enc.means["X"]) / enc.stds["X"])


def test_logistic_matches_newton_solution(spark, data):
    model = classify.fit_logistic(data)
    lr = model.stages[-1]
    enc = data.encoding.transform(data.train).select(
        vector_to_array("features").alias("x"), F.col("IS_DELAYED").cast("double").alias("y"), data.weight_column().alias("w")
    ).collect()
    X = np.array([r.x for r in enc])
    y = np.array([r.y for r in enc])
    w = np.array([r.w for r in enc])
    Xb = np.hstack([np.ones((len(X), 1)), X])
    beta = np.zeros(Xb.shape[1])
    penalty = np.ones(Xb.shape[1])
    penalty[0] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + penalty * beta
        hess = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + np.diag(penalty)
        beta -= np.linalg.solve(hess, grad)
    assert abs(lr.intercept - beta[0]) < 2e-3
    assert np.max(np.abs(lr.coefficients.toArray() - beta[1:])) < 2e-3


def test_forest_is_the_same_however_its_branches_are_shared_out(data, monkeypatch):
    whole = classify.fit_forest(data).stages[-1]
    monkeypatch.setattr(forest, "LOCAL_ROWS", 800)
    parts = classify.fit_forest(data).stages[-1]
    assert parts.toDebugString.split("\n")[1:] == whole.toDebugString.split("\n")[1:]
    assert parts.totalNumNodes > 12 * 3 and parts.featureImportances == whole.featureImportances


def test_forest_scores_are_those_of_mllib_without_its_walk_down_the_trees(spark, data, monkeypatch):
    model = classify.fit_forest(data)
    # Made-up flights: no distance, and carriers and origins that training never saw.
    odd = data.test.withColumn("DISTANCE", F.lit(None).cast("bigint")).withColumn("AIRLINE", F.lit("??"))
    rows = data.test.unionByName(odd).unionByName(odd.withColumn("ORIGIN_AIRPORT", F.lit("")))
    wanted = model.transform(rows).select("RECORD_ID", vector_to_array("probability")[1].alias("p")).collect()
    monkeypatch.setattr(type(model.stages[-1]), "transform", None)
    scored = classify.score(model, rows).select("RECORD_ID", "probability").collect()
    assert len(wanted) == 3 * data.test.count() and sorted(wanted) == sorted(scored)


def test_trees_share_one_copy_of_the_rows(data, monkeypatch):
    # One row may be sent per tree only where a tree has too many rows for a task.
    monkeypatch.setattr(forest, "_branches", None)
    assert classify.fit_forest(data).stages[-1].getNumTrees == SMALL.forest_trees


def test_many_categories_keep_their_slots(spark):
    # Made-up categories, with an empty one, quotes and letters beyond ASCII.
    names = ["", "'", "é", "ß\"", *(f"C{i}" for i in range(300))]
    enc = fit_encoding(spark.createDataFrame([(n, 1.0) for n in names], "CAT string, X double"), ["X"], ["CAT"], min_count=1)
    sql = enc.categorical_sql()
    found = spark.sql(sql.replace("__THIS__", "{rows}"), rows=spark.createDataFrame([(n,) for n in [*names, "unseen"]], "CAT string"))
    assert {r.CAT: r.idx__CAT for r in found.collect()} == {**{n: float(i) for i, n in enumerate(sorted(names))}, "unseen": 304.0}
    # No map is long: each key is compared with the value in turn.
    assert max(part.count("unhex") for part in sql.split("map(")) < 40


def test_one_tree_splits_where_the_classes_part():
    # Made-up rows: late exactly above the second of four values.
    codes = forest.Codes([np.array([1.0, 2.0, 3.0])], [])
    rows = np.zeros(400, codes.rows)
    rows["f0"] = np.arange(400) % 4
    rows["late"], rows["copies"] = rows["f0"] > 1, 1
    rules = forest.Rules(seed=1, trees=1, max_depth=3, min_leaf=20, weights=(1.0, 1.0))
    nodes = forest.grow(codes, rules, 0, 1, rows).sort_values("node")
    assert nodes[["node", "on_time", "late", "feature"]].to_numpy().tolist() == [[1, 200, 200, 0], [2, 200, 0, -1], [3, 0, 200, -1]]
    assert nodes["threshold"].iloc[0] == 2.0 and nodes["gain"].iloc[0] == pytest.approx(0.5)


def test_large_nodes_count_only_the_smaller_side_of_a_split(monkeypatch):
    # Made-up rows: lateness depends on all features a little, so that splits are uneven.
    draw = np.random.default_rng(5)
    codes = forest.Codes([np.arange(7.0), np.arange(3.0)], [40, 5])
    rows = np.zeros(60_000, codes.rows)
    for f, n in enumerate((8, 4, 40, 5)):
        rows[f"f{f}"] = draw.integers(0, n, len(rows))
    rows["late"] = draw.random(len(rows)) < 0.1 + 0.02 * rows["f0"] + 0.01 * (rows["f2"] % 7) + 0.03 * rows["f1"]
    rows["copies"] = 1 + draw.integers(0, 2, len(rows))
    rules = forest.Rules(seed=3, trees=1, max_depth=9, min_leaf=20, weights=(1.0, 2.0))
    counted, count = [], forest._Counter.counts
    monkeypatch.setattr(forest._Counter, "counts", lambda self, chosen: counted.append(len(chosen)) or count(self, chosen))
    by_side = forest.grow(codes, rules, 0, 1, rows).sort_values("node", ignore_index=True)
    assert counted[0] == len(rows) and sum(counted[1:]) < 9 * len(rows) / 2
    monkeypatch.setattr(forest, "_FEW_ROWS", len(rows))
    assert by_side.equals(forest.grow(codes, rules, 0, 1, rows).sort_values("node", ignore_index=True))


def test_scores_are_compared_with_their_copies(spark):
    before = spark.createDataFrame([(1, 0.5), (1, 0.5), (2, None)], "id int, p double")
    after = spark.createDataFrame([(1, 0.5), (1, 0.25), (2, None)], "id int, p double")
    assert classify.compare_scores(before, before) == (3, 0)
    assert classify.compare_scores(before, after) == (3, 1)
    assert classify.compare_scores(before.limit(0), before.limit(0)) == (0, 0)


def test_training_rows_are_stored_compressed(spark, data):
    # Files, not uncompressed checkpoints: a row of the split takes less than its 16 columns of 8 bytes.
    files = data.split.inputFiles()
    assert files and all(name.endswith(".parquet") for name in files)


def test_majority_baseline_predicts_the_commonest_training_class(data):
    common = max(data.class_counts, key=data.class_counts.get)
    scored = classify.score(classify.fit_majority(data), data.test)
    assert {r[0] for r in scored.select("probability").distinct().collect()} == {float(common)}
    assert scored.count() == data.test.count()


def test_forest_importance_is_ranked_and_named(spark, data):
    model = classify.fit_forest(data)
    values = dict(zip(data.encoding.names(), model.stages[-1].featureImportances.toArray()))
    rows = classify.forest_importance(spark, model, data.encoding, top_n=10).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert [r["importance"] for r in rows] == sorted(values.values(), reverse=True)[:10]
    assert all(values[r["feature"]] == r["importance"] for r in rows)


def test_saved_models_score_the_same(spark, data, scratch):
    for name in classify.MODEL_NAMES:
        model = classify.FITTERS[name](data)
        path = f"{scratch}/{name}"
        model.write().overwrite().save(path)
        model.write().overwrite().save(path)
        before = classify.score(model, data.test)
        after = classify.score(PipelineModel.load(path), data.test)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_best_model_rule(spark):
    rows = [
        {"model": "baseline_majority", "f1": 0.9, "roc_auc": 0.5},
        {"model": "logistic_regression", "f1": 0.5, "roc_auc": 0.7},
        {"model": "random_forest", "f1": 0.4, "roc_auc": 0.8},
    ]
    assert classify.choose_best(rows) == ("random_forest", 0.4)
    rows[0]["f1"] = 0.0
    assert classify.choose_best(rows)[0] == "logistic_regression"


def test_training_layout_spreads_copies_and_ignores_input_layout(spark):
    from pyspark.sql import functions as F

    from tarmac.models.classify import _data_layout

    # One row repeated many times next to a few distinct rows.
    rows = [(1, 0.5)] * 3000 + [(i, float(i)) for i in range(2, 60)]
    df = spark.createDataFrame(rows, "a long, b double")
    a = _data_layout(df.repartition(3), copies_together=100)
    b = _data_layout(df.orderBy(F.rand(4)).repartition(11), copies_together=100)

    def layout(x):
        return x.withColumn("p", F.spark_partition_id()).groupBy("p", "a", "b").count().collect()

    assert sorted(map(tuple, layout(a))) == sorted(map(tuple, layout(b)))
    hot_parts = a.where("a = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_parts > 1 and a.count() == len(rows)
