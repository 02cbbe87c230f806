from collections import Counter

from pyspark.sql import functions as F

from tarmac.models.split import class_quotas, stratified_split


def _rows(n_pos, n_neg):
    return [(i, 1) for i in range(n_pos)] + [(10_000 + i, 0) for i in range(n_neg)]


def _test_counts(df):
    return Counter((r.y, r.is_test) for r in df.collect())


def test_quotas_largest_remainder():
    q = class_quotas({0: 8471, 1: 3718}, 0.25)
    assert sum(q.values()) == 3048  # ceil(0.25 * 12189)
    assert q == {0: 2118, 1: 930}
    assert class_quotas({0: 3, 1: 1}, 0.25) == {0: 1, 1: 0}


def test_split_hits_quotas_exactly(spark):
    df = spark.createDataFrame(_rows(37, 113), "id long, y int")
    out = stratified_split(df, label="y", seed=42, test_share=0.25)
    q = class_quotas({1: 37, 0: 113}, 0.25)
    c = _test_counts(out)
    assert c[(1, True)] == q[1] and c[(0, True)] == q[0]
    assert c[(1, False)] + c[(1, True)] == 37


def test_split_independent_of_partitioning_and_order(spark):
    df = spark.createDataFrame(_rows(50, 150), "id long, y int")
    a = {r.id for r in stratified_split(df, "y", 42).where("is_test").collect()}
    shuffled = df.orderBy(F.rand(1)).repartition(7)
    b = {r.id for r in stratified_split(shuffled, "y", 42).where("is_test").collect()}
    c = {r.id for r in stratified_split(df, "y", 43).where("is_test").collect()}
    assert a == b
    assert a != c


def test_split_cut_inside_a_group_of_copies(spark):
    # One exact row repeated many times next to a few distinct rows: the cut lands inside the copies.
    rows = [(1, 0)] * 400 + [(i, 0) for i in range(2, 30)]
    df = spark.createDataFrame(rows, "id long, y int").repartition(5)
    out = stratified_split(df, "y", 42, 0.25)
    assert out.count() == len(rows)
    assert out.where("is_test").count() == class_quotas({0: len(rows)}, 0.25)[0]
    assert Counter(r.id for r in out.collect()) == Counter(r[0] for r in rows)


def test_split_single_class_and_empty(spark):
    df = spark.createDataFrame([(i, 0) for i in range(9)], "id long, y int")
    assert stratified_split(df, "y").where("is_test").count() == 3
    empty = spark.createDataFrame([], "id long, y int")
    assert stratified_split(empty, "y").count() == 0
