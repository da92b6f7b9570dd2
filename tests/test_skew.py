"""Hot-key split joins equal plain joins."""

from daybook.operators.skew import hot_keys, skew_split_join


def _sides(spark):
    left = spark.createDataFrame([("hot", i) for i in range(60)] + [("warm", i) for i in range(5)]
                                 + [("cold", 1), (None, 2), ("gone", 3)], "k string, v int")
    right = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("warm", "W"), ("cold", "C"), (None, "N")],
                                  "k string, r string")
    return left, right


def test_hot_keys_are_the_big_ones(spark):
    left, _ = _sides(spark)
    assert [tuple(r) for r in hot_keys(left, ["k"], share=0.3).collect()] == [("hot", 3)]
    assert hot_keys(left, ["k"], share=0.99).count() == 0


def test_split_join_equals_plain_join(spark):
    left, right = _sides(spark)
    for how in ("inner", "left"):
        want = sorted(map(tuple, left.join(right, ["k"], how).collect()), key=str)
        for share in (0.3, 0.01):
            got = sorted(map(tuple, skew_split_join(left, right, ["k"], how, share=share).collect()), key=str)
            assert got == want


def test_hot_key_on_both_sides_is_split(spark):
    left = spark.range(400).selectExpr("if(id < 300, 'hot', string(id)) AS k", "id AS v")
    right = spark.range(50).selectExpr("if(id < 40, 'hot', string(id + 300)) AS k", "id AS r")
    joined = skew_split_join(left, right, ["k"], share=0.05)
    assert joined.count() == left.join(right, "k").count()
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


def test_empty_sides(spark):
    left, right = _sides(spark)
    assert skew_split_join(left.limit(0), right, ["k"]).count() == 0
    assert skew_split_join(left, right.limit(0), ["k"], "left").count() == left.count()
