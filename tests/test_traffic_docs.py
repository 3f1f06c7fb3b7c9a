"""Request-log and booking-export jobs against SQL statements."""

import pytest

from comanda.plans import bookings, traffic
from tests.compare import assert_same_rows
from tests.conftest import duck_views, sf_dir

CASES = [
    (traffic.dedupe_request_log, traffic.DEDUPE_REQUEST_LOG_SQL),
    (traffic.late_request_report, traffic.LATE_REQUEST_REPORT_SQL),
    (traffic.user_sessions, traffic.USER_SESSIONS_SQL),
    (bookings.normalize_reservation_docs, bookings.NORMALIZE_RESERVATION_DOCS_SQL),
    (bookings.combined_reservations, bookings.COMBINED_RESERVATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), duck_views(root), sql)
