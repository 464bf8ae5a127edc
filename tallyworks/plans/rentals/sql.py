"""DuckDB SQL reference queries for the rental reports."""

WITH_RENTAL_VIEWS = """
WITH listings AS (
    SELECT film_id, rental_rate, entry.category_id, entry.name AS category
    FROM (SELECT *, unnest(categories) AS entry FROM films)
), timed AS (
    SELECT *, coalesce(list_sum(payments), 0) AS paid, date_trunc('month', rental_date)::DATE AS rental_month,
           sign(micros) * (abs(micros) // 1000000) AS seconds
    FROM (SELECT *, epoch_us(return_date) - epoch_us(rental_date) AS micros FROM rentals)
), categorised AS (
    SELECT * FROM timed JOIN inventory USING (inventory_id) JOIN listings USING (film_id)
), set_members AS (
    SELECT 'starts_with_a' AS city_set, * FROM renters WHERE city LIKE 'a%'
    UNION ALL SELECT 'has_hyphen', * FROM renters WHERE city LIKE '%-%'
)"""

FILMS_PER_CATEGORY = f"{WITH_RENTAL_VIEWS} SELECT category, count(*) AS film_count FROM listings GROUP BY ALL"

TOP_ACTORS_BY_RENTAL_DURATION = """
SELECT (row_number() OVER (ORDER BY total_duration DESC NULLS LAST, actor_id))::INT AS place, *
FROM (
    SELECT actor_id, first_name, last_name, sum(rental_duration)::BIGINT AS total_duration
    FROM film_actors JOIN films USING (film_id) GROUP BY ALL
) QUALIFY place <= 10"""

TOP_ACTOR_NAMES_BY_RENTAL_DURATION = """
SELECT (row_number() OVER (ORDER BY total_duration DESC NULLS LAST, first_name, last_name))::INT AS place, *
FROM (
    SELECT first_name, last_name, sum(rental_duration)::BIGINT AS total_duration
    FROM film_actors JOIN films USING (film_id) GROUP BY ALL
) QUALIFY place <= 10"""

TOP_ACTORS_BY_RENTALS = """
SELECT (row_number() OVER (ORDER BY rental_count DESC, actor_id))::INT AS place, *
FROM (
    SELECT actor_id, first_name, last_name, count(*) AS rental_count
    FROM rentals JOIN inventory USING (inventory_id) JOIN film_actors USING (film_id) GROUP BY ALL
) QUALIFY place <= 10"""

TOP_CATEGORY_BY_RENTAL_RATE = f"""{WITH_RENTAL_VIEWS}
SELECT category_id, category, sum(rental_rate) AS total_rate FROM listings
GROUP BY ALL ORDER BY total_rate DESC NULLS LAST, category_id LIMIT 1"""

TOP_CATEGORY_NAME_BY_RENTAL_RATE = f"""{WITH_RENTAL_VIEWS}
SELECT category, sum(rental_rate) AS total_rate FROM listings
GROUP BY ALL ORDER BY total_rate DESC NULLS LAST, category LIMIT 1"""

TOP_CATEGORY_BY_PAYMENTS = f"""{WITH_RENTAL_VIEWS}
SELECT category_id, category, sum(paid) AS total_paid FROM categorised
GROUP BY ALL ORDER BY total_paid DESC, category_id LIMIT 1"""

FILMS_NOT_IN_INVENTORY = "SELECT film_id, title FROM films WHERE film_id NOT IN (SELECT film_id FROM inventory)"

TOP_ACTORS_IN_CHILDREN_FILMS = f"""{WITH_RENTAL_VIEWS}
SELECT (rank() OVER (ORDER BY film_count DESC))::INT AS place, *
FROM (
    SELECT actor_id, first_name, last_name, count(*) AS film_count
    FROM film_actors JOIN listings USING (film_id) WHERE category_id = 3 GROUP BY ALL
) QUALIFY place <= 3"""

TOP_ACTOR_NAMES_IN_CHILDREN_FILMS = f"""{WITH_RENTAL_VIEWS}
SELECT (dense_rank() OVER (ORDER BY film_count DESC))::INT AS place, *
FROM (
    SELECT first_name, last_name, count(*) AS film_count
    FROM film_actors JOIN listings USING (film_id) WHERE category_id = 3 GROUP BY ALL
) QUALIFY place <= 3"""

TOP_ACTOR_COUNTS_PER_CATEGORY = f"""{WITH_RENTAL_VIEWS}
SELECT category_id, (dense_rank() OVER (PARTITION BY category_id ORDER BY film_count DESC))::INT AS place,
       actor_id, first_name, last_name, film_count
FROM (
    SELECT category_id, actor_id, first_name, last_name, count(*) AS film_count
    FROM film_actors JOIN listings USING (film_id) GROUP BY ALL
) QUALIFY place <= 3"""

COSTAR_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.actor_id AS one, b.actor_id AS other FROM film_actors a JOIN film_actors b USING (film_id)
), reached(actor_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = actor_id WHERE other > origin
)
SELECT actor_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT actor_id, min(origin) AS group_id FROM reached GROUP BY ALL)"""

STOCK_AND_USE = f"""{WITH_RENTAL_VIEWS}
SELECT film_id, title, count(DISTINCT inventory_id) AS copies,
       count(inventory_id) FILTER (rental_id IS NULL) AS idle_copies, count(rental_id) AS rental_count,
       count(rental_id) FILTER (return_date IS NULL) AS open_count, coalesce(sum(paid), 0) AS total_paid
FROM films LEFT JOIN inventory USING (film_id) LEFT JOIN timed USING (inventory_id) GROUP BY ALL"""

RENTAL_LENGTH_BY_CATEGORY = f"""{WITH_RENTAL_VIEWS}
SELECT category_id, count(*) AS n, avg(seconds) AS mean_seconds, stddev_samp(seconds) AS std_seconds,
       min(seconds) AS min_seconds, quantile_cont(seconds, 0.25) AS p25, quantile_cont(seconds, 0.5) AS p50,
       quantile_cont(seconds, 0.75) AS p75, max(seconds) AS max_seconds
FROM categorised WHERE seconds IS NOT NULL GROUP BY ALL"""

CATEGORY_MONTH_REVENUE = f"""{WITH_RENTAL_VIEWS}
SELECT category_id, rental_month, count(rental_id) AS rental_count, coalesce(sum(paid), 0) AS total_paid
FROM (
    SELECT category_id, unnest((SELECT list(DISTINCT rental_month) FROM timed)) AS rental_month
    FROM (SELECT DISTINCT category_id FROM listings)
) LEFT JOIN categorised USING (category_id, rental_month) GROUP BY ALL"""

# Exact distinct counts, used as ground truth for the approximate counts.
EXACT_CUSTOMER_REACH = f"""{WITH_RENTAL_VIEWS}
SELECT category_id, rental_month, count(*) AS rental_count, count(DISTINCT customer_id) AS customers
FROM categorised GROUP BY category_id, ROLLUP (rental_month)"""

LEDGER = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, film_id, city
FROM rentals LEFT JOIN inventory USING (inventory_id) LEFT JOIN renters USING (customer_id)"""

ACTIVITY_BY_CITY = """
SELECT city, count(*) FILTER (active = 1) AS active_count, count(*) FILTER (active = 0) AS inactive_count
FROM renters WHERE city IS NOT NULL GROUP BY ALL"""

RENTAL_TIME_BY_CITY_SET = f"""{WITH_RENTAL_VIEWS}
SELECT city_set, city, sum(seconds)::BIGINT AS total_seconds
FROM timed JOIN set_members USING (customer_id) GROUP BY ALL"""

RENTAL_TIME_BY_CITY = (
    f"SELECT DISTINCT city, total_seconds FROM ({RENTAL_TIME_BY_CITY_SET})"
)

TOP_CATEGORY_BY_RENTAL_TIME = f"""{WITH_RENTAL_VIEWS}
SELECT *, total_seconds / 3600 AS total_hours FROM (
    SELECT city_set, category_id, category, sum(seconds)::BIGINT AS total_seconds
    FROM categorised JOIN set_members USING (customer_id) WHERE seconds IS NOT NULL GROUP BY ALL
) QUALIFY total_seconds = max(total_seconds) OVER (PARTITION BY city_set)"""

OVERDUE_SHARE_BY_CITY = """
SELECT city, count(*) AS rental_count, count(*) FILTER (overdue) AS overdue_count, avg(overdue::INT) AS overdue_share
FROM (
    SELECT city, coalesce(return_date, TIMESTAMP '2025-01-01') > rental_date + to_days(rental_duration) AS overdue
    FROM rentals JOIN renters USING (customer_id) JOIN inventory USING (inventory_id) JOIN films USING (film_id)
    WHERE city IS NOT NULL AND rental_duration IS NOT NULL
) GROUP BY ALL"""

TOP_CUSTOMERS_PER_CITY = f"""{WITH_RENTAL_VIEWS}
SELECT city, (rank() OVER (PARTITION BY city ORDER BY total_paid DESC))::INT AS place, customer_id, total_paid
FROM (
    SELECT city, customer_id, sum(paid) AS total_paid
    FROM timed JOIN renters USING (customer_id) WHERE city IS NOT NULL GROUP BY ALL
) QUALIFY place <= 3"""

LAPSED_CUSTOMERS = """
SELECT customer_id, city, max(rental_date) AS last_rental_date
FROM renters JOIN rentals USING (customer_id) WHERE active = 1
GROUP BY ALL HAVING last_rental_date < TIMESTAMP '2024-07-01'"""

RENTAL_STREAKS = """
WITH days AS (SELECT DISTINCT customer_id, rental_date::DATE AS day FROM rentals),
firsts AS (SELECT * FROM days EXCEPT SELECT customer_id, day + 1 FROM days),
lasts AS (SELECT * FROM days EXCEPT SELECT customer_id, day - 1 FROM days),
streaks AS (
    SELECT f.customer_id, f.day AS first_day, min(l.day) - f.day + 1 AS length
    FROM firsts f JOIN lasts l ON f.customer_id = l.customer_id AND l.day >= f.day GROUP BY 1, 2
)
SELECT customer_id, sum(length)::BIGINT AS rental_days, count(*) AS streak_count, max(length) AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start
FROM streaks GROUP BY ALL"""

REPORT_OVERVIEW = f"""
SELECT report, label, figure::DECIMAL(38,2) AS figure FROM (
    SELECT 1, category, film_count FROM ({FILMS_PER_CATEGORY})
    UNION ALL SELECT 2, first_name || ' ' || last_name, total_duration FROM ({TOP_ACTORS_BY_RENTAL_DURATION})
    UNION ALL SELECT 3, category, total_rate FROM ({TOP_CATEGORY_BY_RENTAL_RATE})
    UNION ALL SELECT 4, title, NULL FROM ({FILMS_NOT_IN_INVENTORY})
    UNION ALL SELECT 5, first_name || ' ' || last_name, film_count FROM ({TOP_ACTORS_IN_CHILDREN_FILMS})
    UNION ALL SELECT 6, city, inactive_count FROM ({ACTIVITY_BY_CITY})
    UNION ALL SELECT 7, city, total_seconds FROM ({RENTAL_TIME_BY_CITY})
) lines(report, label, figure)"""

CATEGORY_TIME_BY_CITY = f"""{WITH_RENTAL_VIEWS}
SELECT city, category_id, count(*) AS rental_count, count(*) - count(return_date) AS open_count,
       sum(seconds)::BIGINT AS total_seconds
FROM categorised JOIN renters USING (customer_id) WHERE city IS NOT NULL GROUP BY ALL"""

INTEGRITY_VIOLATIONS = """
SELECT this.rental_id, this.inventory_id, 'copy_still_out' AS violation,
       first(earlier.rental_id ORDER BY earlier.return_date DESC NULLS FIRST, earlier.rental_id) AS other_rental_id
FROM rentals this JOIN rentals earlier USING (inventory_id)
WHERE (earlier.rental_date, earlier.rental_id) < (this.rental_date, this.rental_id)
  AND coalesce(earlier.return_date > this.rental_date, true)
GROUP BY ALL
UNION ALL
SELECT rental_id, inventory_id, 'returned_before_rented', NULL FROM rentals WHERE return_date < rental_date
UNION ALL
SELECT rental_id, inventory_id, 'unknown_copy', NULL FROM rentals ANTI JOIN inventory USING (inventory_id)
UNION ALL
SELECT rental_id, inventory_id, 'unknown_film', NULL
FROM rentals JOIN inventory USING (inventory_id) ANTI JOIN films USING (film_id)
UNION ALL
SELECT rental_id, inventory_id, 'unknown_customer', NULL FROM rentals ANTI JOIN renters USING (customer_id)"""

STOCKOUTS = """
WITH lasting AS (
    SELECT film_id, inventory_id, rental_date, coalesce(return_date, 'infinity') AS return_date
    FROM rentals JOIN inventory USING (inventory_id) WHERE coalesce(return_date > rental_date, true)
), levels AS (
    SELECT film_id, instant, count(DISTINCT inventory_id) FILTER (return_date > instant) AS out_then,
           count(DISTINCT inventory_id) FILTER (rental_date < instant) AS out_before
    FROM (SELECT DISTINCT film_id, rental_date AS instant FROM lasting) JOIN lasting USING (film_id)
    WHERE instant BETWEEN rental_date AND return_date GROUP BY ALL
)
SELECT film_id, copies, coalesce(max(out_then), 0) AS peak_out,
       first(instant ORDER BY out_then DESC, instant) AS peak_at,
       count(*) FILTER (out_then = copies AND out_before < copies) AS stockouts
FROM (SELECT film_id, count(*) AS copies FROM inventory GROUP BY ALL) LEFT JOIN levels USING (film_id) GROUP BY ALL"""
