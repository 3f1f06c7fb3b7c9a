"""Write jobs: outcomes against SQL statements, and next tables checked by rule."""

import pytest

from comanda.plans import changes
from tests.compare import assert_same_rows
from tests.conftest import duck_views, sf_dir

CASES = [(getattr(changes, n), getattr(changes, f"{n.upper()}_SQL")) for n in changes.ROUTES] + [
    (changes.cascade_delete_preview, changes.CASCADE_DELETE_PREVIEW_SQL),
    (changes.generate_users, changes.GENERATE_USERS_SQL),
    (changes.generate_restaurants, changes.GENERATE_RESTAURANTS_SQL),
    (changes.reload_tables, changes.RELOAD_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), duck_views(root), sql)
