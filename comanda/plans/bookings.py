"""Jobs over table bookings: slot counts, availability and booking statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from comanda.functions.parse import ISO_INSTANT
from comanda.operators import availability, mutations, sketches
from comanda.plans.changes import CANCEL_RESERVATIONS_SQL, CREATE_RESERVATIONS_SQL
from comanda.session import run_dir, table_path
from comanda.sources.schemas import SCHEMAS
from comanda.sources import docs
from comanda.sources.store import (append_rows, commit_parts, current_version, read_current, stored_part, write_and_read,
                                   write_parquet)
from comanda.sources.tables import read_requests, read_table

# SQL for an ISO-8601 text read as a UTC instant cut to milliseconds.
PARSED_DATE_SQL = (f"CASE WHEN regexp_full_match(date, '{ISO_INSTANT[1:-1]}') "
                   "THEN date_trunc('millisecond', TRY_CAST(date AS TIMESTAMPTZ)) END")


def slot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per restaurant and exact booked instant."""
    return availability.slot_counts(read_table(spark, root, "reservations"))


SLOT_COUNTS_SQL = """
SELECT restaurant_id, date, count(DISTINCT id) AS n_reservations
FROM reservations GROUP BY restaurant_id, date
"""


def check_availability(spark: SparkSession, root: str) -> DataFrame:
    """Answer every availability request against the stored bookings."""
    reqs = read_requests(spark, root, "GET /reservations/availability")
    return availability.check_availability(reqs, read_table(spark, root, "reservations"))


CHECK_AVAILABILITY_SQL = f"""
WITH r AS (
  SELECT request_id, actor_id, restaurant_id, date AS raw, {PARSED_DATE_SQL} AS parsed
  FROM (SELECT DISTINCT ON (request_id) * FROM api_requests
        WHERE route = 'GET /reservations/availability')
), s AS (
  SELECT restaurant_id, date, count(DISTINCT id) AS n FROM reservations GROUP BY ALL
), d AS (
  SELECT r.*, CASE WHEN actor_id IS NULL THEN 401
                   WHEN restaurant_id IS NULL OR restaurant_id = '' OR raw IS NULL OR raw = '' THEN 400
                   WHEN parsed IS NULL THEN 500 ELSE 200 END AS status_code
  FROM r
)
SELECT d.request_id, d.status_code,
       CASE WHEN status_code = 200 THEN d.restaurant_id END AS restaurant_id,
       CASE WHEN status_code = 200 THEN d.parsed END AS date,
       CASE WHEN status_code = 200 THEN coalesce(s.n, 0) END AS n_reservations,
       CASE WHEN status_code = 200 THEN coalesce(s.n, 0) < 10 END AS available
FROM d LEFT JOIN s ON s.restaurant_id = d.restaurant_id AND s.date = d.parsed
"""


def full_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots that reached the capacity of ten bookings."""
    return availability.full_slots(read_table(spark, root, "reservations"))


FULL_SLOTS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM reservations)
SELECT restaurant_id, date, count(*) AS n_reservations, count(*) - 10 AS overbooked,
       sum(guests) AS guests
FROM r GROUP BY restaurant_id, date HAVING count(*) >= 10
"""


def slot_guest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per slot: total guests, largest party and zero-guest bookings."""
    t = availability.slot_totals(read_table(spark, root, "reservations"))
    return t.select("restaurant_id", "date", "guests", "max_party", "zero_guest_bookings")


SLOT_GUEST_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM reservations)
SELECT restaurant_id, date, sum(guests) AS guests, max(guests) AS max_party,
       count(*) FILTER (WHERE guests = 0) AS zero_guest_bookings
FROM r GROUP BY restaurant_id, date
"""


def daily_restaurant_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant and booked UTC day: bookings, guests, diners, full slots."""
    return availability.daily_restaurant_bookings(read_table(spark, root, "reservations"))


DAILY_RESTAURANT_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) *, CAST(timezone('UTC', date) AS DATE) AS day FROM reservations),
slots AS (SELECT restaurant_id, day, date, count(*) AS n FROM r GROUP BY ALL)
SELECT r.restaurant_id, r.day, count(*) AS bookings, sum(guests) AS guests,
       count(DISTINCT user_id) AS diners,
       (SELECT count(*) FROM slots s WHERE s.restaurant_id IS NOT DISTINCT FROM r.restaurant_id
          AND s.day = r.day AND s.n >= 10) AS full_slots
FROM r GROUP BY r.restaurant_id, r.day
"""


def top_restaurants_by_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The ten most booked restaurants with their names."""
    return availability.top_restaurants_by_bookings(read_table(spark, root, "reservations"),
                                                    read_table(spark, root, "restaurants"))


TOP_RESTAURANTS_BY_BOOKINGS_SQL = """
WITH c AS (SELECT restaurant_id, count(DISTINCT id) AS bookings FROM reservations GROUP BY 1),
t AS (SELECT *, row_number() OVER (ORDER BY bookings DESC, restaurant_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, t.restaurant_id, x.name, bookings
FROM t LEFT JOIN restaurants x ON x.id = t.restaurant_id WHERE rank <= 10
"""


def peak_slot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bookings by weekday and time of day."""
    return availability.peak_slot_profile(read_table(spark, root, "reservations"))


PEAK_SLOT_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (id) *, timezone('UTC', date) AS d FROM reservations)
SELECT CAST(isodow(d) AS INTEGER) AS weekday, strftime(d, '%H:%M') AS slot_time,
       count(*) AS bookings, sum(guests) AS guests
FROM r GROUP BY ALL
"""


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Users holding two or more bookings for one exact slot."""
    return availability.double_bookings(read_table(spark, root, "reservations"))


DOUBLE_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM reservations)
SELECT user_id, restaurant_id, date, count(*) AS bookings, sum(guests) AS guests,
       list_sort(list(id)) AS ids
FROM r GROUP BY user_id, restaurant_id, date HAVING count(*) >= 2
"""


def repeat_diners(spark: SparkSession, root: str) -> DataFrame:
    """Users who booked the same restaurant more than once."""
    return availability.repeat_diners(read_table(spark, root, "reservations"))


REPEAT_DINERS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM reservations)
SELECT user_id, restaurant_id, count(*) AS visits, min(date) AS first_date, max(date) AS last_date
FROM r GROUP BY user_id, restaurant_id HAVING count(*) >= 2
"""


def approx_distinct_diners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct diners per restaurant (sketch), exact booking counts."""
    return sketches.distinct_diners(read_table(spark, root, "reservations"))


def booking_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of booking lead time in hours, per restaurant."""
    return sketches.lead_time_quantiles(read_table(spark, root, "reservations"))


def normalize_reservation_docs(spark: SparkSession, root: str) -> DataFrame:
    """Read the document-store booking export into the reservations schema.

    Writes the normalized rows and a quarantine of unreadable rows (with the
    reason) and returns the normalized rows.
    """
    good, quarantine = docs.normalize_reservation_docs(read_table(spark, root, "reservation_docs"))
    out = run_dir(spark, "normalize_reservation_docs")
    write_parquet(quarantine, f"{out}/quarantine")
    return write_and_read(spark, good, f"{out}/reservations")


_DOCS_SQL = f"""
SELECT _id AS id, userId AS user_id, restaurantId AS restaurant_id, {PARSED_DATE_SQL} AS date,
       CASE WHEN guests = floor(guests) THEN CAST(guests AS INTEGER) END AS guests,
       createdAt AS created_at, updatedAt AS updated_at
FROM reservation_docs"""

NORMALIZE_RESERVATION_DOCS_SQL = f"SELECT * FROM ({_DOCS_SQL}) WHERE date IS NOT NULL AND guests IS NOT NULL"


def import_reservation_docs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the document store's bookings to the reservations at ``store``, and say what became of each.

    Only the new rows are written. Unreadable bookings and those without their restaurant or
    account are written apart. Running the job again on the same ``store`` adds nothing. Without
    one, the stored reservations of ``root`` grow in a run folder of their own.
    """
    store = store or run_dir(spark, "import_reservation_docs")
    if current_version(spark, store) is None:
        commit_parts(spark, store, {"reservations": [stored_part(spark, table_path(root, "reservations"))]})
    exported = read_table(spark, root, "reservation_docs")
    good, quarantine = docs.normalize_reservation_docs(exported)
    ids = lambda df, column, flag: df.select(F.col("id").alias(column)).distinct().withColumn(flag, F.lit(True))
    known = good.join(ids(read_current(spark, store, "reservations", SCHEMAS["reservations"]), "id", "_stored"), "id", "left")
    known = known.join(ids(read_table(spark, root, "app_users"), "user_id", "_user"), "user_id", "left")
    known = known.join(ids(read_table(spark, root, "restaurants"), "restaurant_id", "_place"), "restaurant_id", "left")
    outcome = (F.when(F.col("_stored").isNotNull(), "stored")
               .when(F.col("_user").isNull() | F.col("_place").isNull(), "parent_unknown").otherwise("appended"))
    out = f"{run_dir(spark, 'import_reservation_docs')}"
    decided = write_and_read(spark, known.withColumn("outcome", outcome).select(*good.columns, "outcome"), f"{out}/decided")
    unreadable = write_and_read(spark, quarantine, f"{out}/unreadable")
    write_parquet(decided.filter("outcome = 'parent_unknown'").drop("outcome"), f"{out}/parent_unknown")
    added = append_rows(spark, store, {"reservations": decided.filter("outcome = 'appended'").drop("outcome")})
    write_parquet(spark.createDataFrame(list(added.items()), "table_name string, rows_appended long").coalesce(1), f"{out}/report")
    return decided.select("id", "outcome").unionByName(unreadable.select(F.col("_id").alias("id"), F.lit("unreadable").alias("outcome")))


def combined_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Relational and document bookings merged into one table, one row per id."""
    good, _ = docs.normalize_reservation_docs(read_table(spark, root, "reservation_docs"))
    merged = docs.combine_reservations(read_table(spark, root, "reservations"), good)
    out = run_dir(spark, "combined_reservations")
    return write_and_read(spark, merged, f"{out}/reservations")


COMBINED_RESERVATIONS_SQL = f"""
WITH u AS (SELECT DISTINCT *, 1 AS prio, 'relational' AS source FROM reservations
           UNION ALL SELECT *, 0, 'document' FROM ({NORMALIZE_RESERVATION_DOCS_SQL}))
SELECT id, user_id, restaurant_id, date, guests, created_at, updated_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, prio DESC) AS n FROM u) WHERE n = 1
"""


IMPORT_RESERVATION_DOCS_SQL = f"""
SELECT id, CASE WHEN date IS NULL OR guests IS NULL THEN 'unreadable' WHEN id IN (SELECT id FROM reservations) THEN 'stored'
                WHEN user_id IN (SELECT id FROM app_users) AND restaurant_id IN (SELECT id FROM restaurants) THEN 'appended'
                ELSE 'parent_unknown' END AS outcome
FROM ({_DOCS_SQL})
"""


def availability_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How often an answered availability check turns into a booking within an hour.

    Checks are the answered (200) availability requests; bookings are the
    accepted (201) booking requests of the same log; both are matched on
    user, restaurant and exact slot.
    """
    checks_req = read_requests(spark, root, "GET /reservations/availability")
    answered = availability.check_availability(checks_req, read_table(spark, root, "reservations")) \
        .filter("status_code = 200").select("request_id", "restaurant_id", "date", "available")
    checks = answered.join(checks_req.select("request_id", "actor_id", "request_ts"), "request_id")
    booking_req = read_requests(spark, root, "POST /reservations")
    created = mutations.create_reservations(read_table(spark, root, "reservations"),
                                            read_table(spark, root, "restaurants"),
                                            read_table(spark, root, "app_users"), booking_req)
    booked = created.outcomes.filter("status_code = 201").select("request_id", "date").join(
        booking_req.select("request_id", "actor_id", "restaurant_id", "request_ts"), "request_id")
    return availability.check_conversion(checks, booked)


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of bookings cancelled, per restaurant and month of the booked slot.

    Bookings are the stored ones plus those the log's booking requests add;
    cancellations are the log's accepted cancellations.
    """
    reservations = read_table(spark, root, "reservations")
    created = mutations.create_reservations(reservations, read_table(spark, root, "restaurants"),
                                            read_table(spark, root, "app_users"),
                                            read_requests(spark, root, "POST /reservations"))
    cancelled = mutations.cancel_reservations(reservations, read_requests(spark, root, "DELETE /reservations/:id"))
    return availability.cancellation_rate(reservations, created.extras["slot_changes"],
                                          cancelled.extras["slot_changes"])


AVAILABILITY_CONVERSION_SQL = f"""
WITH ck AS ({CHECK_AVAILABILITY_SQL}),
r AS (SELECT DISTINCT ON (request_id) request_id, actor_id, request_ts, restaurant_id FROM api_requests),
c AS (SELECT ck.request_id, ck.restaurant_id, ck.date, ck.available, r.actor_id, r.request_ts
      FROM ck JOIN r USING (request_id) WHERE ck.status_code = 200),
b AS (SELECT o.date, r.actor_id, r.restaurant_id, r.request_ts
      FROM ({CREATE_RESERVATIONS_SQL}) o JOIN r USING (request_id) WHERE o.status_code = 201),
m AS (SELECT c.*, EXISTS (SELECT 1 FROM b WHERE b.actor_id = c.actor_id AND b.restaurant_id = c.restaurant_id
                          AND b.date = c.date AND b.request_ts >= c.request_ts
                          AND epoch_us(b.request_ts) - epoch_us(c.request_ts) <= 3600000000) AS converted
      FROM c)
SELECT restaurant_id, CAST(timezone('UTC', request_ts) AS DATE) AS day, count(*) AS checks,
       count(*) FILTER (WHERE NOT available) AS full_checks, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM m GROUP BY ALL
"""

CANCELLATION_RATE_SQL = f"""
WITH v AS (SELECT DISTINCT ON (id) id, restaurant_id, date FROM reservations),
r AS (SELECT DISTINCT ON (request_id) request_id, restaurant_id FROM api_requests),
created AS (SELECT r.restaurant_id, o.date FROM ({CREATE_RESERVATIONS_SQL}) o JOIN r USING (request_id)
            WHERE o.status_code = 201),
gone AS (SELECT v.restaurant_id, v.date FROM ({CANCEL_RESERVATIONS_SQL}) x JOIN v ON v.id = x.entity_id
         WHERE x.status_code = 200),
u AS (SELECT restaurant_id, date, 1 AS b, 0 AS c FROM v UNION ALL SELECT restaurant_id, date, 1, 0 FROM created
      UNION ALL SELECT restaurant_id, date, 0, 1 FROM gone)
SELECT restaurant_id, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month, sum(b) AS bookings,
       sum(c) AS cancelled, CASE WHEN sum(b) > 0 THEN sum(c) / sum(b) END AS cancellation_rate
FROM u GROUP BY ALL
"""


def peak_tables_in_use(spark: SparkSession, root: str, stay_minutes: int = 120) -> DataFrame:
    """Per restaurant and day, the most tables and guests present at one time, for planning seats and staff."""
    return availability.tables_in_use(read_table(spark, root, "reservations"), stay_minutes)


PEAK_TABLES_IN_USE_SQL = """
WITH b AS (SELECT DISTINCT ON (id) restaurant_id, timezone('UTC', date) AS s, timezone('UTC', date) + INTERVAL 2 HOUR AS e, guests
           FROM reservations),
days AS (SELECT DISTINCT restaurant_id, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM b),
t AS (SELECT restaurant_id, day, day AS moment FROM days
      UNION SELECT b.restaurant_id, day, s FROM b JOIN days USING (restaurant_id) WHERE s >= day AND s < day + INTERVAL 1 DAY),
n AS (SELECT t.restaurant_id, day, moment, count(b.s) AS tables, coalesce(sum(guests), 0) AS guests
      FROM t LEFT JOIN b ON b.restaurant_id = t.restaurant_id AND s <= moment AND moment < e GROUP BY ALL)
SELECT restaurant_id, CAST(day AS DATE) AS day, max(tables) AS peak_tables,
       timezone('UTC', min(moment) FILTER (WHERE tables = m)) AS peak_at, max(guests) AS peak_guests
FROM (SELECT *, max(tables) OVER (PARTITION BY restaurant_id, day) AS m FROM n) GROUP BY restaurant_id, day
"""
