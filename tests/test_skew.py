"""Splitting hot keys off a join gives the same rows as the plain join."""

from collections import Counter

from saleslake.operators.skew import hot_keys, join_splitting_hot_keys


def test_split_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 7) + 2) for i in range(300)] + [(1000, None), (1001, 99)],
        "rental_id BIGINT, inventory_id BIGINT",
    )
    small = spark.createDataFrame([(k, k * 10) for k in range(1, 9)], "inventory_id BIGINT, film_id BIGINT")
    hot = hot_keys(big, "inventory_id", share=0.3)
    assert hot == [1]
    for how in ("inner", "left"):
        plain = Counter(map(tuple, big.join(small, "inventory_id", how).select("rental_id", "film_id").collect()))
        split = Counter(map(tuple, join_splitting_hot_keys(big, small, "inventory_id", hot, how)
                            .select("rental_id", "film_id").collect()))
        assert split == plain
    assert join_splitting_hot_keys(big, small, "inventory_id", []).count() == big.join(small, "inventory_id").count()
