"""Small cases with the rows worked out by hand, one for each rule that a report could misread."""

import datetime as dt
from decimal import Decimal

from tessera.plans import census, rentals, reviews, salaries, trips

DAY = dt.datetime(2026, 3, 2)


def rows(df):
    return [tuple(x) for x in df.collect()]


def store(spark):
    """Films 1 to 3 in categories; film 3 has no copy. Rental 1 is paid twice, rental 3 not at all."""
    category = spark.createDataFrame([(1, 7, "Action"), (2, 7, "Action"), (2, 8, "Animation"), (3, 9, "Drama")], "film_id long, category_id int, name string")
    inventory = spark.createDataFrame([(10, 1), (20, 2), (21, 2)], "inventory_id long, film_id long")
    hours = [(1, 10, 1, 2), (2, 20, 1, 3), (3, 21, 2, 5), (4, 10, 2, None)]
    rental = [(r, copy, who, DAY, None if h is None else DAY + dt.timedelta(hours=h)) for r, copy, who, h in hours]
    rental = spark.createDataFrame(rental, "rental_id long, inventory_id long, customer_id long, rental_date timestamp, return_date timestamp")
    paid = [(1, 1, "5.00"), (2, 1, "5.00"), (3, 2, "3.00"), (4, None, "99.00")]
    payment = spark.createDataFrame([(i, r, Decimal(x)) for i, r, x in paid], "payment_id long, rental_id long, amount decimal(5,2)")
    return category, inventory, rental, payment


def test_films_count_in_every_category(spark):
    assert rows(rentals.films_per_category(store(spark)[0])) == [(7, "Action", 2), (8, "Animation", 1), (9, "Drama", 1)]


def test_revenue_counts_repeated_payments_only_of_known_rentals(spark):
    category, inventory, rental, payment = store(spark)
    assert rows(rentals.top_revenue_category(payment, rental, inventory, category)) == [(7, "Action", Decimal("13.00"))]


def test_film_without_a_copy(spark):
    film = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "film_id long, title string")
    assert rows(rentals.films_not_in_stock(film, store(spark)[1])) == [(3, "C")]


def test_only_flags_one_and_zero_count(spark):
    renter = spark.createDataFrame([(1, "X", 1), (1, "X", 0), (1, "X", 2), (1, "X", None), (2, "Y", 1)], "city_id int, city string, active int")
    assert rows(rentals.customer_activity_by_city(renter)) == [(1, "X", 1, 1), (2, "Y", 1, 0)]


def test_rental_time_of_returned_copies(spark):
    """In A-B Action has 2 + 3 hours and Animation 3; C-D has both at 5; E has no hyphen."""
    category, inventory, rental, _ = store(spark)
    renter = spark.createDataFrame([(1, 1, "A-B"), (2, 2, "C-D"), (3, 3, "E")], "customer_id long, city_id int, city string")
    one = rentals.top_category_by_city(rental, renter, inventory, category)
    both = rentals.top_category_by_city(rental, renter, inventory, category, ties=True)
    first = (1, "A-B", 7, "Action", 5 * 3600)
    assert sorted(rows(one)) == [first, (2, "C-D", 7, "Action", 5 * 3600)]
    assert sorted(rows(both)) == [first, (2, "C-D", 7, "Action", 5 * 3600), (2, "C-D", 8, "Animation", 5 * 3600)]


def test_months_of_a_station(spark):
    """A missing side counts as 0 in a month with the other; the month has no leading zero."""
    may = dt.datetime(2025, 5, 31, 23, 59)
    full = [(may, may, "001", None, "002", *[None] * 9), (may + dt.timedelta(minutes=1), None, "001", None, None, *[None] * 9), (None, may, "003", None, "001", *[None] * 9)]
    metrics = trips.station_month_metrics(spark.createDataFrame(full, trips.TRIP_SCHEMA))
    assert sorted(rows(metrics)) == [("001", 1, 0, "2025-5-01"), ("001", 1, 0, "2025-6-01"), ("002", 0, 1, "2025-5-01")]
    many = spark.createDataFrame([(f"{i:03}", 1, 0, "2025-5-01") for i in range(30)], "StationId string, DepartureCount long, ReturnCount long, Month string")
    batches = {x["StationId"]: x["batch"] for x in trips.station_metric_items(many).collect()}
    assert batches == {f"{i:03}": i // 25 for i in range(30)}


def test_reports_of_the_review_store(spark):
    # made-up reviews
    data = [("a", "good", 5, DAY), ("b", "worse", 1, DAY + dt.timedelta(hours=23)), ("c", "-", 3, None), ("d", "longer", 4, DAY + dt.timedelta(days=1))]
    reviewed = spark.createDataFrame(data, "reviewId string, content string, score int, at timestamp")
    assert [x["reviewId"] for x in reviews.latest_reviews(reviewed).orderBy("rank").collect()] == ["d", "b", "a", "c"]
    assert sorted(x["reviewId"] for x in reviews.short_reviews(reviewed).collect()) == ["a", "c"]
    midnight = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert {tuple(x) for x in reviews.daily_review_score(reviewed).collect()} == {(midnight, 3.0), (midnight + 86_400_000, 4.0), (None, 3.0)}


def test_salary_levels(spark):
    data = [(1, "SE", "Dev", 10, 10, "x"), (2, "SE", "Dev", 90, 30, "x"), (3, "EN", "Ops", 5, 5, "x"), (4, None, None, 7, 7, "x")]
    people = spark.createDataFrame(data, "id long, experience_level string, job_title string, salary long, salary_in_usd long, employee_residence string")
    assert {x["id"]: x["biggest_salary"] for x in salaries.salary_level_max(people).collect()} == {1: 30, 2: 30, 3: 5, 4: 7}
    assert {x[0] for x in salaries.job_titles(people).collect()} >= {"Dev", "Ops"}


def test_census_questions(spark):
    """Four men and two women; unknown values count nowhere but in their own column."""
    high, low = ">50K", "<=50K"
    data = [("Male", 30, "US", high, 60), ("Male", 50, "US", low, 60), ("Male", None, "US", low, 40), ("Male", 40, None, high, 20), ("Female", 20, "DE", high, 10), ("Female", 22, "DE", None, None), (None, 90, "DE", low, 30)]
    people = spark.createDataFrame(data, "sex string, age int, country string, salary string, hours int")
    assert rows(census.sex_counts(people)) == [("Male", 4), ("Female", 2)]
    assert rows(census.mean_age(people)) == [(40.0,)]
    assert rows(census.country_share(people, "DE")) == [(0.5,)]
    assert {x["salary"]: (x["mean_age"], x["std_age"]) for x in census.age_by_income(people).collect()}[high] == (30.0, 10.0)
