"""Film-rental store reports.

Inputs are the store's tables: ``film``, ``film_category`` (film to category, with the
category name), ``film_actor`` (film to actor, with the actor's name), ``inventory``
(copies of films), ``renter`` (customers with their city), ``rental`` and ``payment``.

Plans aggregate before they join wherever the join would otherwise fan rows out:
payments are counted or summed per film before the film is joined to its actors or
categories, so a film with ten actors does not multiply its payment rows by ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import best_per_group, sums_with_labels, top_values_with_ties
from tessera.sources.tables import TableSet, read_table


def paid_rentals_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``film_id, payments, amount``: payment rows and their sum per film.

    A payment reaches a film through its rental and that rental's inventory copy;
    payments with no (or an unknown) rental count nowhere, and a rental paid twice
    counts twice. Each hop is pre-aggregated, so the joins carry one row per rental,
    then per copy, instead of one row per payment.
    """
    per_rental = (
        payment.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    per_copy = (
        per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    )


def films_per_category(film_category: DataFrame) -> DataFrame:
    """Films per category, most first; a film in two categories counts in both."""
    counts = sums_with_labels(film_category, ["category_id"], ["name"], {"films_in_category": F.count("*")})
    return counts.select(
        "category_id", "name", F.col("films_in_category").cast("bigint").alias("films_in_category")
    ).orderBy(F.desc("films_in_category"), F.asc("category_id"))


FILMS_PER_CATEGORY_SQL = """
SELECT category_id, min(name) AS name, count(*) AS films_in_category
FROM film_category GROUP BY category_id
ORDER BY films_in_category DESC, category_id
"""


def actors_by_rentals(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_actor: DataFrame,
    k: int = 10,
    ascending: bool = True,
) -> DataFrame:
    """Actors ranked by the paid rentals of their films (payment rows), first ``k``.

    ``ascending=True`` gives the least rented actors, ``False`` the most rented.
    """
    per_film = paid_rentals_per_film(payment, rental, inventory)
    rented = film_actor.select("actor_id", "film_id", "first_name", "last_name").join(
        per_film.select("film_id", "payments"), "film_id"
    )
    per_actor = sums_with_labels(
        rented, ["actor_id"], ["first_name", "last_name"], {"films_rented": F.sum("payments")}
    ).withColumn("films_rented", F.col("films_rented").cast("bigint"))
    by_count = F.asc("films_rented") if ascending else F.desc("films_rented")
    return per_actor.orderBy(by_count, F.asc("actor_id")).limit(k)


_ACTORS_BY_RENTALS_SQL = """
WITH per_film AS (
  SELECT i.film_id, count(*) AS payments
  FROM payment p JOIN rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  GROUP BY i.film_id)
SELECT fa.actor_id, min(fa.first_name) AS first_name, min(fa.last_name) AS last_name,
       CAST(sum(pf.payments) AS BIGINT) AS films_rented
FROM film_actor fa JOIN per_film pf ON fa.film_id = pf.film_id
GROUP BY fa.actor_id
ORDER BY films_rented {direction}, actor_id
LIMIT 10
"""

ACTORS_BY_RENTALS_SQL = _ACTORS_BY_RENTALS_SQL.format(direction="ASC")
ACTORS_BY_RENTALS_MOST_SQL = _ACTORS_BY_RENTALS_SQL.format(direction="DESC")


def top_revenue_category(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, k: int = 1
) -> DataFrame:
    """Categories by money spent on their films (exact decimal sum), first ``k``."""
    per_film = paid_rentals_per_film(payment, rental, inventory)
    spent = film_category.select("film_id", "category_id", "name").join(per_film.select("film_id", "amount"), "film_id")
    per_category = sums_with_labels(spent, ["category_id"], ["name"], {"amount_spent": F.sum("amount")}).withColumn(
        "amount_spent", F.col("amount_spent").cast("decimal(18,2)")
    )
    return per_category.orderBy(F.desc("amount_spent"), F.asc("category_id")).limit(k)


TOP_REVENUE_CATEGORY_SQL = """
WITH per_film AS (
  SELECT i.film_id, sum(p.amount) AS amount
  FROM payment p JOIN rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  GROUP BY i.film_id)
SELECT fc.category_id, min(fc.name) AS name, CAST(sum(pf.amount) AS DECIMAL(18,2)) AS amount_spent
FROM film_category fc JOIN per_film pf ON fc.film_id = pf.film_id
GROUP BY fc.category_id
ORDER BY amount_spent DESC, category_id
LIMIT 1
"""


def films_not_in_stock(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with no copy in the inventory (an anti join, not a left join + NULL test)."""
    return film.select("film_id", "title").join(inventory.select("film_id"), "film_id", "left_anti")


FILMS_NOT_IN_STOCK_SQL = """
SELECT film_id, title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def top_actors_in_category(
    film_category: DataFrame, film_actor: DataFrame, category: str = "Children", k: int = 3
) -> DataFrame:
    """Actors whose role count in films of ``category`` is among the ``k`` highest counts."""
    films = film_category.where(F.col("name") == category).select("film_id")
    roles = sums_with_labels(
        film_actor.join(films, "film_id", "left_semi"),
        ["actor_id"],
        ["first_name", "last_name"],
        {"roles_in_films": F.count("*")},
    ).withColumn("roles_in_films", F.col("roles_in_films").cast("bigint"))
    return top_values_with_ties(roles, "roles_in_films", k).select(
        "actor_id", "first_name", "last_name", "roles_in_films"
    ).orderBy(F.desc("roles_in_films"), F.desc("actor_id"))


TOP_ACTORS_IN_CATEGORY_SQL = """
WITH roles AS (
  SELECT fa.actor_id, min(fa.first_name) AS first_name, min(fa.last_name) AS last_name,
         count(*) AS roles_in_films
  FROM film_actor fa
  WHERE fa.film_id IN (SELECT film_id FROM film_category WHERE name = 'Children')
  GROUP BY fa.actor_id),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY roles_in_films DESC) AS dr FROM roles)
SELECT actor_id, first_name, last_name, roles_in_films FROM ranked WHERE dr <= 3
ORDER BY roles_in_films DESC, actor_id DESC
"""


def customer_activity_by_city(renter: DataFrame) -> DataFrame:
    """Active (1) and inactive (0) customers per city; other flags count in neither."""
    counts = sums_with_labels(
        renter,
        ["city_id"],
        ["city"],
        {"active": F.count_if(F.col("active") == 1), "not_active": F.count_if(F.col("active") == 0)},
    )
    return counts.select(
        "city_id", "city", F.col("active").cast("bigint").alias("active"), F.col("not_active").cast("bigint").alias("not_active")
    ).orderBy(F.desc("not_active"), F.asc("city_id"))


CUSTOMER_ACTIVITY_BY_CITY_SQL = """
SELECT city_id, min(city) AS city,
       count(*) FILTER (WHERE active = 1) AS active,
       count(*) FILTER (WHERE active = 0) AS not_active
FROM renter GROUP BY city_id
ORDER BY not_active DESC, city_id
"""


def category_rent_time_by_city(
    rental: DataFrame,
    renter: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    prefix: str | None = "a",
    city_contains: str | None = "-",
) -> DataFrame:
    """``city_id, city, category_id, name, rent_time``: returned-rental seconds per city and category.

    The selective filters (city substring, category prefix) are applied to the small
    sides first; the rental time is summed in microseconds and reported in whole
    seconds, truncated toward zero. Either filter may be ``None``.
    """
    cities = renter.select("customer_id", "city_id", "city")
    if city_contains is not None:
        cities = cities.where(F.col("city").contains(city_contains))
    categories = film_category.select("film_id", "category_id", "name")
    if prefix is not None:
        categories = categories.where(F.lower("name").startswith(prefix.lower()))
    micros = F.unix_micros("return_date") - F.unix_micros("rental_date")
    rentals = (
        rental.where(F.col("return_date").isNotNull())
        .select("customer_id", "inventory_id", micros.alias("micros"))
        .join(cities, "customer_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(categories, "film_id")
    )
    return (
        sums_with_labels(rentals, ["city_id", "category_id"], ["city", "name"], {"micros": F.sum("micros")})
        .select(
            "city_id",
            "city",
            "category_id",
            "name",
            # integral division: exact for any sum, truncating toward zero
            F.expr("micros div 1000000").alias("rent_time"),
        )
    )


def top_category_by_city(
    rental: DataFrame,
    renter: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    prefix: str | None = "a",
    city_contains: str | None = "-",
    ties: bool = False,
) -> DataFrame:
    """Per city, the category with the longest total rental time.

    ``ties=False`` keeps one category (lowest id on a tie); ``ties=True`` keeps every
    category tied at the city's maximum.
    """
    per_pair = category_rent_time_by_city(rental, renter, inventory, film_category, prefix, city_contains)
    order = [F.desc("rent_time")] if ties else [F.desc("rent_time"), F.asc("category_id")]
    return best_per_group(per_pair, ["city_id"], order, ties=ties)


_TOP_CATEGORY_BY_CITY_SQL = """
WITH kept AS (
  SELECT rn.city_id, rn.city, fc.category_id, fc.name,
         epoch_us(r.return_date) - epoch_us(r.rental_date) AS micros
  FROM rental r
  JOIN renter rn ON r.customer_id = rn.customer_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film_category fc ON i.film_id = fc.film_id
  WHERE r.return_date IS NOT NULL AND rn.city LIKE '%-%' AND starts_with(lower(fc.name), 'a')),
per_pair AS (
  SELECT city_id, min(city) AS city, category_id, min(name) AS name,
         CAST(trunc(sum(micros) / 1000000) AS BIGINT) AS rent_time
  FROM kept GROUP BY city_id, category_id),
ranked AS (
  SELECT *, {rank_fn} OVER (PARTITION BY city_id ORDER BY rent_time DESC{tie_break}) AS pos FROM per_pair)
SELECT city_id, city, category_id, name, rent_time FROM ranked WHERE pos = 1
"""

TOP_CATEGORY_BY_CITY_SQL = _TOP_CATEGORY_BY_CITY_SQL.format(rank_fn="row_number()", tie_break=", category_id")
TOP_CATEGORY_BY_CITY_TIES_SQL = _TOP_CATEGORY_BY_CITY_SQL.format(rank_fn="rank()", tie_break="")


# Jobs over a folder of the store's tables: (spark, tables_dir) -> DataFrame.


def payment_check(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals without or with several payments, and payments of no known rental.

    Payments are added up per rental before the join, so each rental meets one row.
    """
    none = F.lit(0).cast("decimal(15,2)")
    paid = payment.where("rental_id IS NOT NULL").groupBy("rental_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    rentals = rental.select("rental_id", "customer_id").join(paid, "rental_id", "left").withColumn("payments", F.coalesce("payments", F.lit(0)))
    finding = F.when(F.col("payments") == 0, "unpaid").otherwise("repeated")
    amount = F.coalesce(F.col("amount").cast("decimal(15,2)"), none)
    rentals = rentals.where("payments != 1").select(finding.alias("finding"), "rental_id", F.lit(None).cast("long").alias("payment_id"), "customer_id", "payments", amount.alias("amount"))
    unmatched = payment.join(rental.select("rental_id"), "rental_id", "left_anti")
    amount = F.coalesce(F.col("amount").cast("decimal(15,2)"), none)
    return rentals.unionByName(
        unmatched.select(F.lit("unmatched").alias("finding"), "rental_id", "payment_id", "customer_id", F.lit(1).cast("long").alias("payments"), amount.alias("amount"))
    )


RENTAL_PAYMENT_CHECK_SQL = """
WITH paid AS (SELECT rental_id, count(*) AS payments, sum(amount) AS amount FROM payment GROUP BY 1)
SELECT CASE WHEN p.payments IS NULL THEN 'unpaid' ELSE 'repeated' END AS finding, r.rental_id, CAST(NULL AS BIGINT) AS payment_id,
       r.customer_id, coalesce(p.payments, 0) AS payments, CAST(coalesce(p.amount, 0) AS DECIMAL(15, 2)) AS amount
FROM rental r LEFT JOIN paid p ON r.rental_id = p.rental_id WHERE coalesce(p.payments, 0) <> 1
UNION ALL
SELECT 'unmatched', p.rental_id, p.payment_id, p.customer_id, 1, CAST(p.amount AS DECIMAL(15, 2))
FROM payment p WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""


def film_companions(rental: DataFrame, inventory: DataFrame, k: int = 5) -> DataFrame:
    """``film_id, rank, companion_id, shared_customers``: the ``k`` films that most of a film's customers also rented.

    A customer counts once for each film. Counts of film pairs are partial aggregates, so only
    one row per pair and task is shuffled.
    """
    rented = rental.join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct()
    other = rented.withColumnRenamed("film_id", "companion_id")
    pairs = rented.join(other, "customer_id").where("film_id != companion_id")
    shared = pairs.groupBy("film_id", "companion_id").agg(F.count("*").alias("shared_customers"))
    order = Window.partitionBy("film_id").orderBy(F.desc("shared_customers"), "companion_id")
    ranked = shared.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("film_id", "rank", "companion_id", "shared_customers")


FILM_COMPANIONS_SQL = """
WITH rented AS (SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)),
shared AS (
  SELECT a.film_id, b.film_id AS companion_id, count(*) AS shared_customers
  FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY shared_customers DESC, companion_id) AS INTEGER) AS rank,
       companion_id, shared_customers
FROM shared QUALIFY rank <= 5
"""


def run_rental_payment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_check(read_table(spark, tables_dir, "rental"), read_table(spark, tables_dir, "payment"))


def run_film_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_companions(read_table(spark, tables_dir, "rental"), read_table(spark, tables_dir, "inventory"))


def run_films_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_per_category(TableSet(spark, tables_dir).film_category)


def run_actors_by_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return actors_by_rentals(t.payment, t.rental, t.inventory, t.film_actor, k=10, ascending=True)


def run_actors_by_rentals_most(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return actors_by_rentals(t.payment, t.rental, t.inventory, t.film_actor, k=10, ascending=False)


def run_top_revenue_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return top_revenue_category(t.payment, t.rental, t.inventory, t.film_category, k=1)


def run_films_not_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return films_not_in_stock(t.film, t.inventory)


def run_top_actors_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return top_actors_in_category(t.film_category, t.film_actor, "Children", 3)


def run_customer_activity_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_activity_by_city(TableSet(spark, tables_dir).renter)


def run_top_category_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return top_category_by_city(t.rental, t.renter, t.inventory, t.film_category, "a", "-", ties=False)


def run_top_category_by_city_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return top_category_by_city(t.rental, t.renter, t.inventory, t.film_category, "a", "-", ties=True)
