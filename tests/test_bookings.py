"""Booking jobs against their SQL statements, on the small and the odd tables."""

import datetime as dt

import pytest
from comanda.plans import bookings
from tests.compare import assert_same_rows
from tests.conftest import duck_views, sf_dir

CASES = [
    (bookings.slot_counts, bookings.SLOT_COUNTS_SQL),
    (bookings.check_availability, bookings.CHECK_AVAILABILITY_SQL),
    (bookings.full_slots, bookings.FULL_SLOTS_SQL),
    (bookings.slot_guest_totals, bookings.SLOT_GUEST_TOTALS_SQL),
    (bookings.daily_restaurant_bookings, bookings.DAILY_RESTAURANT_BOOKINGS_SQL),
    (bookings.top_restaurants_by_bookings, bookings.TOP_RESTAURANTS_BY_BOOKINGS_SQL),
    (bookings.peak_slot_profile, bookings.PEAK_SLOT_PROFILE_SQL),
    (bookings.double_bookings, bookings.DOUBLE_BOOKINGS_SQL),
    (bookings.repeat_diners, bookings.REPEAT_DINERS_SQL),
    (bookings.availability_conversion, bookings.AVAILABILITY_CONVERSION_SQL),
    (bookings.import_reservation_docs, bookings.IMPORT_RESERVATION_DOCS_SQL),
    (bookings.peak_tables_in_use, bookings.PEAK_TABLES_IN_USE_SQL),
    (bookings.cancellation_rate, bookings.CANCELLATION_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), duck_views(root), sql)


def _booked(spark, *rows):
    """Made-up bookings as (id, user, restaurant, hour on the first of March, guests)."""
    start = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(i, u, r, start + dt.timedelta(hours=h), g) for i, u, r, h, g in rows],
                                 "id string, user_id string, restaurant_id string, date timestamp, guests int")


def test_importing_twice_adds_nothing(spark, tmp_path):
    from comanda.sources.store import read_current
    root, store = sf_dir("sf0.001"), str(tmp_path / "store")
    rows = lambda: sorted(map(str, read_current(spark, store, "reservations").collect()))
    count = lambda df: {r.outcome: r["count"] for r in df.groupBy("outcome").count().collect()}
    first = count(bookings.import_reservation_docs(spark, root, store))
    after, stored = rows(), sorted(map(str, spark.read.parquet(f"{root}/reservations.parquet").collect()))
    assert first["appended"] > 0 and len(after) == len(stored) + first["appended"] and not set(stored) - set(after)
    second = count(bookings.import_reservation_docs(spark, root, store))
    assert rows() == after and "appended" not in second
    assert second["stored"] == first.get("stored", 0) + first["appended"]
