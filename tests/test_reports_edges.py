"""Report semantics on small hand-made tables: ties at the limit, empty categories, duplicate bridge
rows, null keys and amounts, names differing in case, and empty tables."""

from decimal import Decimal

from saleslake.operators import reports as Q


def _t(spark):
    return {
        "category": spark.createDataFrame(
            [(1, "Children"), (2, "children"), (3, "Drama"), (4, "Drama"), (5, "Opera"), (6, "Empty$")],
            "category_id INT, name STRING"),
        "film_category": spark.createDataFrame(
            [(10, 1), (11, 1), (11, 1), (12, 2), (13, 3), (14, 4), (15, 99), (16, 6)],
            "film_id BIGINT, category_id INT"),
        "film": spark.createDataFrame(
            [(10, "A"), (11, "B"), (12, "B"), (13, "C "), (14, "c"), (15, "D"), (16, "E")],
            "film_id BIGINT, title STRING"),
        "actor": spark.createDataFrame(
            [(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BO", "KIM"), (4, "CY", "ZED"), (5, "AL", "ZED")],
            "actor_id BIGINT, first_name STRING, last_name STRING"),
        "film_actor": spark.createDataFrame(
            [(1, 10), (2, 11), (3, 10), (3, 11), (4, 10), (4, 11), (5, 12), (5, 12)],
            "actor_id BIGINT, film_id BIGINT"),
        "inventory": spark.createDataFrame(
            [(100, 10), (101, 11), (102, 13), (103, 14), (104, None), (105, 16)],
            "inventory_id BIGINT, film_id BIGINT"),
        "rental": spark.createDataFrame(
            [(1000, 100), (1001, 100), (1002, 101), (1003, 102), (1004, 103), (1005, 104), (1006, 999), (1007, 105)],
            "rental_id BIGINT, inventory_id BIGINT"),
        "payment": spark.createDataFrame(
            [(1000, Decimal("1.00")), (1000, Decimal("2.00")), (1002, None), (1003, Decimal("5.50")),
             (1004, Decimal("4.50")), (None, Decimal("9.00")), (1007, None)],
            "rental_id BIGINT, amount DECIMAL(12,2)"),
    }


def test_films_per_category(spark):
    t = _t(spark)
    assert [tuple(r) for r in Q.films_per_category(t).collect()] == [
        ("Children", 3), ("Drama", 2), ("Empty$", 1), ("children", 1)]
    assert [tuple(r) for r in Q.films_per_category(t, by_id=True).collect()] == [
        (1, "Children", 3), (2, "children", 1), (3, "Drama", 1), (4, "Drama", 1), (6, "Empty$", 1)]


def test_actor_rentals_tie_and_limit(spark):
    t = _t(spark)
    full = [tuple(r) for r in Q.actor_rentals(t, limit=None).collect()]
    # ANN LEE merges actors 1 and 2: film 10 (two rentals) and film 11 (one rental).
    assert full == [("ANN", "LEE", 3), ("BO", "KIM", 3), ("CY", "ZED", 3)]
    assert [tuple(r) for r in Q.actor_rentals(t, limit=2).collect()] == full[:2]


def test_category_revenue_nulls_last(spark):
    t = _t(spark)
    rows = [tuple(r) for r in Q.category_revenue(t, limit=None).collect()]
    assert rows == [("Drama", Decimal("10.00"), 2), ("Children", Decimal("3.00"), 2), ("Empty$", None, 0)]
    assert [tuple(r) for r in Q.category_revenue(t, limit=1).collect()] == rows[:1]


def test_unstocked(spark):
    t = _t(spark)
    assert sorted(r[0] for r in Q.unstocked_films(t).collect()) == ["B", "D"]
    assert sorted(r[0] for r in Q.unstocked_films(t, distinct=True).collect()) == ["B", "D"]


def test_category_actors_exact_name(spark):
    t = _t(spark)
    assert [tuple(r) for r in Q.category_actors(t).collect()] == [
        ("ANN", "LEE", 3), ("BO", "KIM", 3), ("CY", "ZED", 3)]
    assert [tuple(r) for r in Q.category_actors(t, category="children").collect()] == [("AL", "ZED", 2)]
    assert Q.category_actors(t, category="Nope").count() == 0


def test_empty_tables(spark):
    t = {k: v.limit(0) for k, v in _t(spark).items()}
    for df in Q.report_suite(t).values():
        assert df.count() == 0
