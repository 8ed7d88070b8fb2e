import pytest

from tessera.plans import rentals
from tests.oracle import assert_matches

CASES = [
    (rentals.run_films_per_category, rentals.FILMS_PER_CATEGORY_SQL, True),
    (rentals.run_actors_by_rentals, rentals.ACTORS_BY_RENTALS_SQL, True),
    (rentals.run_actors_by_rentals_most, rentals.ACTORS_BY_RENTALS_MOST_SQL, True),
    (rentals.run_top_revenue_category, rentals.TOP_REVENUE_CATEGORY_SQL, True),
    (rentals.run_films_not_in_stock, rentals.FILMS_NOT_IN_STOCK_SQL, False),
    (rentals.run_top_actors_in_category, rentals.TOP_ACTORS_IN_CATEGORY_SQL, True),
    (rentals.run_customer_activity_by_city, rentals.CUSTOMER_ACTIVITY_BY_CITY_SQL, True),
    (rentals.run_top_category_by_city, rentals.TOP_CATEGORY_BY_CITY_SQL, False),
    (rentals.run_top_category_by_city_ties, rentals.TOP_CATEGORY_BY_CITY_TIES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rental_reports_match_sql(spark, data_root, folder, job, sql, ordered):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def test_top_values_keep_ties(spark):
    from tessera.operators.relational import top_values_with_ties

    df = spark.createDataFrame([(i, c) for i, c in enumerate([5, 5, 4, 3, 3, 2])], "actor_id int, n int")
    kept = top_values_with_ties(df, "n", 3)
    assert sorted(r.n for r in kept.collect()) == [3, 3, 4, 5, 5]


def test_payments_do_not_fan_out_over_actors(spark):
    # made-up rows: one film with two actors and one rental paid twice
    payment = spark.createDataFrame([(1, 10, 2.0), (2, 10, 3.0), (3, None, 9.0)], "payment_id long, rental_id long, amount double")
    rental = spark.createDataFrame([(10, 100)], "rental_id long, inventory_id long")
    inventory = spark.createDataFrame([(100, 7)], "inventory_id long, film_id long")
    film_actor = spark.createDataFrame(
        [(1, 7, "A", "X"), (2, 7, "B", "Y")], "actor_id long, film_id long, first_name string, last_name string"
    )
    out = rentals.actors_by_rentals(payment, rental, inventory, film_actor).collect()
    assert [(r.actor_id, r.films_rented) for r in out] == [(1, 2), (2, 2)]
