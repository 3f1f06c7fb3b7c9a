"""Edge cases of the write, access and availability rules on small made-up tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from comanda.operators import mutations
from comanda.sources import schemas

T0 = dt.datetime(2025, 5, 30, 20, 0, 0)


def _df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def _users(spark, *rows):
    full = [(i, n, e, "hash", r, T0, T0) for i, n, e, r in rows]
    return _df(spark, schemas.APP_USERS, full)


def _restaurants(spark, *rows):
    return _df(spark, schemas.RESTAURANTS, [(i, n, "Cartago", o, T0, T0) for i, n, o in rows])


def _reqs(spark, route, *rows):
    """Requests as (request_id, seq, actor_id, actor_role, {payload})."""
    out = []
    for rid, seq, actor, role, payload in rows:
        fields = {f: None for f in schemas.PAYLOAD_FIELDS}
        fields.update(payload)
        out.append((rid, seq, T0, T0, route, actor, role, *[fields[f] for f in schemas.PAYLOAD_FIELDS]))
    return _df(spark, schemas.API_REQUESTS, out)


def _status(outcomes):
    return {r.request_id: r.status_code for r in outcomes.collect()}


# --------------------------------------------------------------------------- accounts

def test_register_first_valid_request_claims_the_email(spark):
    users = _users(spark, ("u1", "Ana", "ana@example.com", "client"))
    reqs = _reqs(spark, "POST /auth/register",
                 ("a", 1, None, None, {"name": None, "email": "test@example.com", "password": "p", "role": "client"}),
                 ("b", 2, None, None, {"name": "B", "email": "test@example.com", "password": "p", "role": "client"}),
                 ("c", 3, None, None, {"name": "C", "email": "test@example.com", "password": "p", "role": "client"}),
                 ("d", 4, None, None, {"name": "D", "email": "ana@example.com", "password": "p", "role": "client"}),
                 ("e", 5, None, None, {"name": "E", "email": "e@example.com", "password": "p", "role": None}),
                 ("f", 6, None, None, {"name": "F", "email": "ANA@example.com", "password": "p", "role": "admin"}))
    m = mutations.register_users(users, reqs)
    assert _status(m.outcomes) == {"a": 500, "b": 201, "c": 400, "d": 400, "e": 500, "f": 201}
    assert m.tables["app_users"].count() == 3


def test_update_folds_fields_and_keeps_role(spark):
    users = _users(spark, ("u1", "Ana", "ana@example.com", "client"), ("u2", "Bo", "bo@example.com", "client"))
    reqs = _reqs(spark, "PUT /auth/update",
                 ("a", 1, "u1", "client", {"name": "Ana Maria"}),
                 ("b", 2, "u1", "client", {"email": "new@example.com", "name": ""}),
                 ("c", 3, "u2", "client", {"email": "ana@example.com"}),
                 ("d", 4, "u2", "client", {"email": "new@example.com"}),
                 ("e", 5, "zz", "client", {"name": "X"}),
                 ("f", 6, None, None, {"name": "X"}))
    m = mutations.update_users(users, reqs)
    assert _status(m.outcomes) == {"a": 200, "b": 200, "c": 500, "d": 500, "e": 404, "f": 401}
    row = m.tables["app_users"].filter("id = 'u1'").first()
    assert (row.name, row.email, row.role) == ("Ana Maria", "new@example.com", "client")
    assert m.extras["cache_entries"].count() == 2


def test_delete_user_cascades_and_orphans_owned_restaurants(spark):
    users = _users(spark, ("u1", "Ana", "a@x", "client"), ("adm", "Root", "r@x", "admin"))
    rest = _restaurants(spark, ("r1", "El Sabor Tico", "u1"))
    res = _df(spark, schemas.RESERVATIONS, [("v1", "u1", "r1", T0, 2, T0, T0), ("v2", "adm", "r1", T0, 2, T0, T0)])
    orders = _df(spark, schemas.FOOD_ORDERS, [("o1", "u1", "r1", "pendiente", T0, T0)])
    reqs = _reqs(spark, "DELETE /auth/delete/:id",
                 ("a", 1, "u1", "client", {"path_id": "u1"}), ("b", 2, "adm", "admin", {"path_id": "u1"}),
                 ("c", 3, "adm", "admin", {"path_id": "u1"}), ("d", 4, "adm", "Admin", {"path_id": "adm"}))
    m = mutations.delete_users(users, res, orders, rest, reqs)
    assert _status(m.outcomes) == {"a": 403, "b": 200, "c": 404, "d": 403}
    assert [r.id for r in m.tables["app_users"].collect()] == ["adm"]
    assert [r.id for r in m.tables["reservations"].collect()] == ["v2"]
    assert m.tables["food_orders"].count() == 0
    assert m.tables["restaurants"].first().owner_id is None
    key = m.extras["cache_entries"].first().key
    assert key == spark.range(1).select(F.sha2(F.lit("usuario:u1"), 256)).first()[0]


# --------------------------------------------------------------------------- restaurants

def test_create_restaurant_admin_only_and_owned_by_actor(spark):
    users = _users(spark, ("admin123", "Root", "r@x", "admin"), ("client1", "C", "c@x", "client"))
    reqs = _reqs(spark, "POST /restaurants",
                 ("a", 1, "admin123", "admin", {"name": "Soda La U", "address": "Cartago"}),
                 ("b", 2, "client1", "client", {"name": "Soda La U", "address": "Cartago"}),
                 ("c", 3, "client1", None, {"name": "X", "address": "Y"}),
                 ("d", 4, "admin123", "admin", {"name": "x" * 101, "address": "Y"}),
                 ("e", 5, "admin123", "admin", {"name": "x" * 100, "address": ""}),
                 ("f", 6, "ghost", "admin", {"name": "X", "address": "Y"}))
    m = mutations.create_restaurants(_restaurants(spark), users, reqs)
    assert _status(m.outcomes) == {"a": 201, "b": 403, "c": 403, "d": 500, "e": 201, "f": 500}
    owners = {r.owner_id for r in m.tables["restaurants"].collect()}
    assert owners == {"admin123"}


def test_restaurant_patches_fold_and_owner_rules(spark):
    rest = _restaurants(spark, ("r1", "Old", "u1"), ("r2", "Other", None))
    reqs = _reqs(spark, "PUT /restaurants/:id",
                 ("a", 1, "u1", "client", {"path_id": "r1", "name": "New"}),
                 ("b", 2, "u1", "client", {"path_id": "r1", "address": "Heredia", "name": ""}),
                 ("c", 3, "u2", "client", {"path_id": "r1", "name": "Hijack"}),
                 ("d", 4, "u2", "client", {"path_id": "r2", "name": "Hijack"}),
                 ("e", 5, "adm", "admin", {"path_id": "r2", "name": "Fixed"}),
                 ("f", 6, "adm", "admin", {"path_id": "r9", "name": "Nope"}))
    m = mutations.update_restaurants(rest, reqs)
    assert _status(m.outcomes) == {"a": 200, "b": 200, "c": 403, "d": 403, "e": 200, "f": 404}
    got = {r.id: (r.name, r.address, r.owner_id) for r in m.tables["restaurants"].collect()}
    assert got == {"r1": ("New", "Heredia", "u1"), "r2": ("Fixed", "Cartago", None)}


def test_delete_restaurant_removes_children(spark):
    rest = _restaurants(spark, ("r1", "A", "u1"), ("r2", "B", "u2"))
    menus = _df(spark, schemas.MENUS, [("m1", "Casado", None, Decimal("3500.00"), "r1", T0, T0),
                                       ("m2", "Pinto", None, Decimal("1.00"), "r2", T0, T0)])
    res = _df(spark, schemas.RESERVATIONS, [("v1", "u1", "r1", T0, 2, T0, T0)])
    orders = _df(spark, schemas.FOOD_ORDERS, [("o1", "u1", "r1", "pendiente", T0, T0)])
    reqs = _reqs(spark, "DELETE /restaurants/:id",
                 ("a", 1, "u2", "client", {"path_id": "r1"}), ("b", 2, "u1", "client", {"path_id": "r1"}),
                 ("c", 3, "adm", "admin", {"path_id": "r1"}))
    m = mutations.delete_restaurants(rest, menus, res, orders, reqs)
    assert _status(m.outcomes) == {"a": 403, "b": 200, "c": 404}
    assert [r.id for r in m.tables["menus"].collect()] == ["m2"]
    assert m.tables["reservations"].count() == 0 and m.tables["food_orders"].count() == 0


# --------------------------------------------------------------------------- dishes

def test_create_dish_checks_role_restaurant_and_price(spark):
    rest = _restaurants(spark, ("rest123", "Soda", "adm"))
    empty = _df(spark, schemas.MENUS, [])
    reqs = _reqs(spark, "POST /menus",
                 ("a", 1, "adm", "admin", {"name": "Casado", "price": "4500", "restaurant_id": "rest123"}),
                 ("b", 2, "cli", "client", {"name": "Casado", "price": "4500", "restaurant_id": "rest123"}),
                 ("c", 3, "adm", "admin", {"name": "Casado", "price": "1.005", "restaurant_id": "rest123"}),
                 ("d", 4, "adm", "admin", {"name": "Casado", "price": "-1", "restaurant_id": "rest123"}),
                 ("e", 5, "adm", "admin", {"name": "Casado", "price": "100000000", "restaurant_id": "rest123"}),
                 ("f", 6, "adm", "admin", {"name": "Casado", "price": "abc", "restaurant_id": "rest123"}),
                 ("g", 7, "adm", "admin", {"name": "Casado", "price": "5", "restaurant_id": "nope"}))
    m = mutations.create_menu_items(empty, rest, reqs)
    out = {r.request_id: (r.status_code, r.price) for r in m.outcomes.collect()}
    assert out == {"a": (201, Decimal("4500.00")), "b": (403, None), "c": (201, Decimal("1.01")),
                   "d": (201, Decimal("-1.00")), "e": (500, None), "f": (500, None), "g": (404, None)}


def test_dish_patch_order_and_zero_price(spark):
    menus = _df(spark, schemas.MENUS, [("m1", "Casado", "Arroz", Decimal("3500.00"), "r1", T0, T0)])
    reqs = _reqs(spark, "PUT /menus/:id",
                 ("a", 1, "cli", "client", {"path_id": "nope", "name": "X"}),
                 ("b", 2, "cli", "client", {"path_id": "m1", "name": "X"}),
                 ("c", 3, "adm", "admin", {"path_id": "m1", "price": "0", "description": ""}),
                 ("d", 4, "adm", "admin", {"path_id": "m1", "price": "dos"}))
    m = mutations.update_menu_items(menus, reqs)
    assert _status(m.outcomes) == {"a": 404, "b": 403, "c": 200, "d": 500}
    row = m.tables["menus"].first()
    assert (row.name, row.description, row.price) == ("Casado", "Arroz", Decimal("0.00"))


def test_dish_delete_first_admin_wins(spark):
    menus = _df(spark, schemas.MENUS, [("m1", "Casado", None, Decimal("1.00"), "r1", T0, T0)])
    reqs = _reqs(spark, "DELETE /menus/:id",
                 ("a", 1, "cli", "client", {"path_id": "m1"}), ("b", 2, "adm", "admin", {"path_id": "m1"}),
                 ("c", 3, "adm", "admin", {"path_id": "m1"}))
    m = mutations.delete_menu_items(menus, reqs)
    assert _status(m.outcomes) == {"a": 403, "b": 200, "c": 404}
    assert m.tables["menus"].count() == 0


# --------------------------------------------------------------------------- bookings and orders

def test_bookings_ignore_capacity_and_parse_dates(spark):
    users = _users(spark, ("u1", "U", "u@x", "client"))
    rest = _restaurants(spark, ("r1", "A", "u1"))
    slot = dt.datetime(2025, 6, 1, 20, 0)
    existing = _df(spark, schemas.RESERVATIONS,
                   [(f"v{i}", "u1", "r1", slot, 2, T0, T0) for i in range(10)])
    reqs = _reqs(spark, "POST /reservations",
                 ("a", 1, "u1", "client", {"restaurant_id": "r1", "date": "2025-06-01T20:00:00.000Z", "guests": "4"}),
                 ("b", 2, "u1", "client", {"restaurant_id": "r1", "date": "2025-06-01T14:00:00-06:00", "guests": "0"}),
                 ("c", 3, "u1", "client", {"restaurant_id": "r99", "date": "2025-06-01", "guests": "2"}),
                 ("d", 4, "u1", "client", {"restaurant_id": "r1", "date": "01/06/2025 20:00", "guests": "2"}),
                 ("e", 5, "u1", "client", {"restaurant_id": "r1", "date": "2025-06-01", "guests": "2.5"}),
                 ("f", 6, "ghost", "client", {"restaurant_id": "r1", "date": "2025-06-01", "guests": "2"}),
                 ("g", 7, None, None, {"restaurant_id": "r1", "date": "2025-06-01", "guests": "2"}))
    m = mutations.create_reservations(existing, rest, users, reqs)
    out = {r.request_id: (r.status_code, r.date) for r in m.outcomes.collect()}
    assert out["a"] == (201, slot) and out["b"] == (201, slot)
    assert {k: v[0] for k, v in out.items()} == {"a": 201, "b": 201, "c": 404, "d": 500, "e": 500, "f": 500, "g": 401}
    assert m.tables["reservations"].count() == 12
    assert sorted(r.delta for r in m.extras["slot_changes"].collect()) == [1, 1]


def test_cancel_booking_twice_and_by_anyone(spark):
    res = _df(spark, schemas.RESERVATIONS, [("v1", "u1", "r1", T0, 2, T0, T0), ("v1", "u1", "r1", T0, 2, T0, T0)])
    reqs = _reqs(spark, "DELETE /reservations/:id",
                 ("a", 1, "u2", "client", {"path_id": "v1"}), ("b", 2, "u2", "client", {"path_id": "v1"}))
    m = mutations.cancel_reservations(res, reqs)
    assert _status(m.outcomes) == {"a": 200, "b": 404}
    assert m.tables["reservations"].count() == 0
    assert [r.delta for r in m.extras["slot_changes"].collect()] == [-1]


def test_orders_start_pending_and_only_owner_cancels(spark):
    users = _users(spark, ("u1", "U", "u@x", "client"), ("adm", "A", "a@x", "admin"))
    rest = _restaurants(spark, ("r1", "A", "adm"))
    created = mutations.create_orders(_df(spark, schemas.FOOD_ORDERS, []), rest, users, _reqs(
        spark, "POST /orders", ("a", 1, "u1", "client", {"restaurant_id": "r1"}),
        ("b", 2, "u1", "client", {"restaurant_id": "r9"}), ("c", 3, "ghost", "client", {"restaurant_id": "r1"})))
    assert _status(created.outcomes) == {"a": 201, "b": 404, "c": 500}
    orders = created.tables["food_orders"]
    assert [r.status for r in orders.collect()] == ["pendiente"]
    oid = orders.first().id
    cancelled = mutations.cancel_orders(orders, _reqs(
        spark, "DELETE /orders/:id", ("d", 4, "adm", "admin", {"path_id": oid}),
        ("e", 5, "u1", "client", {"path_id": oid}), ("f", 6, "u1", "client", {"path_id": oid})))
    assert _status(cancelled.outcomes) == {"d": 403, "e": 200, "f": 404}


# --------------------------------------------------------------------------- reads and availability


def test_requests_after_a_deletion_see_the_row_gone(spark):
    users = _users(spark, ("u1", "U", "u@x", "client"), ("adm", "A", "a@x", "admin"))
    rest = _restaurants(spark, ("r1", "A", "adm"))
    removed = {"restaurants": _df(spark, "id string, removed_seq long", [("r1", 5)]),
               "app_users": _df(spark, "id string, removed_seq long", [("u1", 8)])}
    reqs = _reqs(spark, "POST /orders", ("a", 4, "u1", "client", {"restaurant_id": "r1"}),
                 ("b", 6, "u1", "client", {"restaurant_id": "r1"}))
    m = mutations.create_orders(_df(spark, schemas.FOOD_ORDERS, []), rest, users, reqs, removed=removed)
    assert _status(m.outcomes) == {"a": 201, "b": 404}
    upd = mutations.update_users(users, _reqs(spark, "PUT /auth/update", ("c", 7, "u1", "client", {"name": "X"}),
                                              ("d", 9, "u1", "client", {"name": "Y"})), removed=removed)
    assert _status(upd.outcomes) == {"c": 200, "d": 404}


# --------------------------------------------------------------------------- document rules

def test_document_rules_default_role_and_reject_empty_strings(spark):
    users = _users(spark, ("u1", "Ana", "ana@example.com", "client"))
    reqs = _reqs(spark, "POST /auth/register",
                 ("a", 1, None, None, {"name": "Test", "email": "test@example.com", "password": "p"}),
                 ("b", 2, None, None, {"name": "", "email": "b@example.com", "password": "p", "role": "client"}))
    rel = _status(mutations.register_users(users, reqs).outcomes)
    doc = mutations.register_users(users, reqs, profile="document")
    assert rel == {"a": 500, "b": 201}
    assert _status(doc.outcomes) == {"a": 201, "b": 500}
    assert doc.tables["app_users"].filter("email = 'test@example.com'").first().role == "client"


def test_document_rules_check_role_before_the_dish(spark):
    menus = _df(spark, schemas.MENUS, [("m1", "Casado", None, Decimal("1.00"), "r1", T0, T0)])
    reqs = _reqs(spark, "PUT /menus/:id", ("a", 1, "cli", "client", {"path_id": "nope", "name": "X"}))
    assert _status(mutations.update_menu_items(menus, reqs).outcomes) == {"a": 404}
    assert _status(mutations.update_menu_items(menus, reqs, profile="document").outcomes) == {"a": 403}
    dreqs = _reqs(spark, "DELETE /menus/:id", ("b", 2, "cli", "client", {"path_id": "nope"}))
    assert _status(mutations.delete_menu_items(menus, dreqs).outcomes) == {"b": 404}
    assert _status(mutations.delete_menu_items(menus, dreqs, profile="document").outcomes) == {"b": 403}


def test_document_rules_leave_dependants_and_skip_actor_lookup(spark):
    users = _users(spark, ("adm", "A", "a@x", "admin"))
    rest = _restaurants(spark, ("r1", "A", "adm"))
    menus = _df(spark, schemas.MENUS, [("m1", "Casado", None, Decimal("1.00"), "r1", T0, T0)])
    res = _df(spark, schemas.RESERVATIONS, [("v1", "u1", "r1", T0, 2, T0, T0)])
    orders = _df(spark, schemas.FOOD_ORDERS, [("o1", "u1", "r1", "pendiente", T0, T0)])
    reqs = _reqs(spark, "DELETE /restaurants/:id", ("a", 1, "adm", "admin", {"path_id": "r1"}))
    m = mutations.delete_restaurants(rest, menus, res, orders, reqs, profile="document")
    assert _status(m.outcomes) == {"a": 200}
    assert set(m.tables) == {"restaurants"}
    order_reqs = _reqs(spark, "POST /orders", ("b", 2, "ghost", "client", {"restaurant_id": "r1"}))
    assert _status(mutations.create_orders(orders, rest, users, order_reqs).outcomes) == {"b": 500}
    assert _status(mutations.create_orders(orders, rest, users, order_reqs, profile="document").outcomes) == {"b": 201}


def test_dependants_of_a_deleted_row_are_gone_for_later_requests(spark):
    removed = {"restaurants": _df(spark, "id string, removed_seq long", [("r1", 5)]),
               "app_users": _df(spark, "id string, removed_seq long", [("u9", 5)])}
    res = _df(spark, schemas.RESERVATIONS, [("v1", "u1", "r1", T0, 2, T0, T0), ("v2", "u9", "r2", T0, 2, T0, T0)])
    reqs = _reqs(spark, "DELETE /reservations/:id", ("a", 4, "u1", "client", {"path_id": "v2"}),
                 ("b", 6, "u1", "client", {"path_id": "v1"}))
    assert _status(mutations.cancel_reservations(res, reqs, removed=removed).outcomes) == {"a": 200, "b": 404}
    menus = _df(spark, schemas.MENUS, [("m1", "Casado", None, Decimal("1.00"), "r1", T0, T0)])
    mreqs = _reqs(spark, "DELETE /menus/:id", ("c", 7, "adm", "admin", {"path_id": "m1"}))
    assert _status(mutations.delete_menu_items(menus, mreqs, removed=removed).outcomes) == {"c": 404}


def test_an_owner_deleted_earlier_no_longer_owns(spark):
    removed = {"app_users": _df(spark, "id string, removed_seq long", [("u1", 5)])}
    rest = _restaurants(spark, ("r1", "A", "u1"))
    reqs = _reqs(spark, "PUT /restaurants/:id", ("a", 4, "u1", "client", {"path_id": "r1", "name": "B"}),
                 ("b", 6, "u1", "client", {"path_id": "r1", "name": "C"}))
    assert _status(mutations.update_restaurants(rest, reqs, removed=removed).outcomes) == {"a": 200, "b": 403}


def test_dishes_with_the_same_name_are_found(spark):
    from comanda.operators.quality import duplicate_dishes
    # Made-up dishes: two spellings of one name in one restaurant, the same name elsewhere, and one without a name.
    rows = [("m1", "Casado  Típico", "r1", "5.00"), ("m2", " casado típico", "r1", "6.00"), ("m3", "Casado Típico", "r2", "5.00"), ("m4", None, "r1", "1.00")]
    menus = _df(spark, schemas.MENUS, [(i, n, None, Decimal(p), r, T0, T0) for i, n, r, p in rows])
    assert [(r.restaurant_id, r.dishes, r.ids, r.distinct_prices) for r in duplicate_dishes(menus).collect()] == [("r1", 2, ["m1", "m2"], 2)]


def test_an_account_may_send_an_email_again_that_it_set_itself(spark):
    users = _users(spark, ("u1", "Ana", "ana@example.com", "client"), ("u2", "Bo", "bo@example.com", "client"))
    reqs = _reqs(spark, "PUT /auth/update", ("a", 1, "u1", "client", {"email": "new@example.com"}), ("b", 2, "u1", "client", {"email": "new@example.com"}),
                 ("c", 3, "u2", "client", {"email": "new@example.com"}))
    assert _status(mutations.update_users(users, reqs).outcomes) == {"a": 200, "b": 200, "c": 500}
