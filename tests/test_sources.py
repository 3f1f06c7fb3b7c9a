"""Readers and writers: document exports, JSON export, versioned table sets."""

import json
import os
import tempfile
from decimal import Decimal

from comanda.sources import docs, store
from comanda.sources.tables import read_table
from tests.conftest import sf_dir


def test_document_export_with_extended_json_reads_into_relational_columns(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    # Made-up documents in the document store's export shape.
    rows = [
        {"_id": {"$oid": "665f1c"}, "name": "Casado", "description": "", "price": {"$numberDecimal": "1.005"},
         "restaurantId": {"$oid": "r1"}, "createdAt": {"$date": "2025-05-30T20:00:00.000Z"},
         "updatedAt": "2025-05-30T14:00:00-06:00", "__v": 0},
        {"_id": "m2", "name": "Pinto", "price": "abc", "restaurantId": "r1"},
    ]
    with open(os.path.join(folder, "menus.json"), "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")
    got = {r.id: r for r in docs.read_entity(spark, "menus", folder, fmt="json", profile="document").collect()}
    assert got["665f1c"].price == Decimal("1.01")
    assert got["665f1c"].restaurant_id == "r1"
    assert got["665f1c"].created_at == got["665f1c"].updated_at
    assert got["m2"].price is None and got["m2"].description is None


def test_booking_export_matches_the_normalizer(spark):
    root = sf_dir("sf0.001")
    path = os.path.join(root, "reservation_docs.parquet")
    via_reader = docs.read_entity(spark, "reservations", path, profile="document").dropna(subset=["date", "guests"])
    good, quarantine = docs.normalize_reservation_docs(read_table(spark, root, "reservation_docs"))
    assert sorted(map(tuple, via_reader.collect())) == sorted(map(tuple, good.collect()))
    assert quarantine.count() + good.count() == read_table(spark, root, "reservation_docs").count()


def test_table_set_switches_versions_whole(spark):
    root = tempfile.mkdtemp(prefix="tableset-")
    users = read_table(spark, sf_dir("sf0.001"), "app_users")
    v1, counts = store.commit_tables(spark, root, {"app_users": users, "restaurants": users.limit(3)})
    assert store.current_version(spark, root) == v1 and counts["restaurants"] == 3
    v2, _ = store.commit_tables(spark, root, {"app_users": users.limit(1), "restaurants": users.limit(2)})
    assert store.current_version(spark, root) == v2 > v1
    assert store.read_current(spark, root, "app_users").count() == 1
    assert store.read_current(spark, root, "restaurants").count() == 2


def test_appending_writes_only_the_new_rows(spark):
    root = tempfile.mkdtemp(prefix="append-")
    users = read_table(spark, sf_dir("sf0.001"), "app_users")
    store.commit_tables(spark, root, {"app_users": users, "restaurants": users.limit(3)})
    before = store.current_tables(spark, root)
    assert store.append_rows(spark, root, {"app_users": users.limit(5), "restaurants": users.limit(0)}) == {"app_users": 5, "restaurants": 0}
    after = store.current_tables(spark, root)
    assert after["restaurants"] == before["restaurants"] and after["app_users"][:-1] == before["app_users"]
    assert spark.read.parquet(after["app_users"][-1].path).count() == 5
    assert store.read_current(spark, root, "app_users").count() == users.count() + 5
