"""How often the copies of a film are all out, to decide which films to buy or sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.levels import levels_over_time
from tessera.sources.tables import read_table


def _changes(spans: DataFrame, keys: list[str], start: Column, end: Column) -> DataFrame:
    """One more from ``start`` on, and one less from ``end`` on if there is an end."""
    both = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    return spans.select(*keys, F.inline(both)).where("at IS NOT NULL")


def film_stock_outs(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """``film_id, store_id, title, copies, most_out, out_of_stock``: one row per film and store that has copies of it.

    most_out is the largest number of copies out at once, out_of_stock the whole seconds during which
    all were out, between the first and the last rental of the table. A copy that was not returned
    stays out; one with overlapping rentals is out once.
    """
    place = ["film_id", "store_id"]
    lent = rental.where("return_date IS NULL OR return_date > rental_date").select("inventory_id", "rental_date", "return_date")
    lent = lent.join(inventory.select("inventory_id", *place), "inventory_id")
    copy = [*place, "inventory_id"]
    out = levels_over_time(_changes(lent, copy, F.unix_micros("rental_date"), F.unix_micros("return_date")), copy).where("level > 0")
    last = rental.agg(F.unix_micros(F.max("rental_date"))).scalar()
    levels = levels_over_time(_changes(out, place, F.col("at"), F.col("until")), place)
    lasted = F.greatest(F.least(F.coalesce("until", last), last) - F.col("at"), F.lit(0))
    # All copies being out is the highest level there can be, so the highest one and its time are enough.
    highest = levels.groupBy(*place, "level").agg(F.sum(lasted).alias("micros")).groupBy(*place).agg(F.max(F.struct("level", "micros")).alias("top"))
    copies = inventory.groupBy(*place).agg(F.count("*").alias("copies"))
    return (
        copies.join(highest, place, "left")
        .join(film.select("film_id", "title"), "film_id", "left")
        .select(
            *place,
            "title",
            "copies",
            F.coalesce("top.level", F.lit(0)).cast("long").alias("most_out"),
            F.expr("IF(top.level = copies, top.micros div 1000000, 0)").cast("long").alias("out_of_stock"),
        )
    )


FILM_STOCK_OUTS_SQL = """
WITH lent AS (
  SELECT i.film_id, i.store_id, i.inventory_id, r.rental_date AS a, coalesce(r.return_date, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS b
  FROM rental r JOIN inventory i USING (inventory_id)),
period AS (SELECT max(rental_date) AS until FROM rental),
moments AS (
  SELECT film_id, store_id, a AS t FROM lent UNION SELECT film_id, store_id, b FROM lent, period WHERE b <= until
  UNION SELECT film_id, store_id, until FROM lent, period),
spans AS (SELECT *, lead(t, 1, t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS u FROM moments),
counted AS (
  SELECT s.film_id, s.store_id, s.t, s.u, count(DISTINCT l.inventory_id) AS n
  FROM spans s LEFT JOIN lent l ON l.film_id = s.film_id AND l.store_id = s.store_id AND l.a <= s.t AND s.t < l.b GROUP BY ALL),
copies AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY 1, 2)
SELECT c.film_id, c.store_id, any_value(f.title) AS title, c.copies, coalesce(max(n), 0) AS most_out,
       CAST(coalesce(sum(epoch_us(u) - epoch_us(t)) FILTER (WHERE n = c.copies), 0) // 1000000 AS BIGINT) AS out_of_stock
FROM copies c LEFT JOIN counted USING (film_id, store_id) LEFT JOIN film f ON f.film_id = c.film_id GROUP BY c.film_id, c.store_id, c.copies
"""


def run_film_stock_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_stock_outs(*(read_table(spark, tables_dir, x) for x in ("rental", "inventory", "film")))
