"""Bulk mutations: a batch of requests applied to a table, set at a time.

Each operator takes the current tables and the requests of one route and
returns a :class:`Mutation`: the next version of every table it changes and
one outcome row per request (``request_id, status_code, entity_id``).

Checks are an ordered ``when`` chain, so the first failing check gives the
status. A batch equals applying its requests one at a time in ``seq`` order:

* where a request's fate depends on earlier ones (a delete, a claimed email)
  the winner is found with ``min(seq)`` per key -- a partial, map-side
  aggregate followed by a join, which stays balanced when one key is hot;
* patches fold the accepted requests per row and field with
  ``max_by(value, seq)`` over the requests that set the field.

Operators whose two backends disagree take ``profile``: ``"relational"``
(the default) or ``"document"``. The document rules: a missing role becomes
'client' and a missing description ''; empty required strings are invalid;
the actor is not looked up on create; dish edits check the role before the
dish; deletes leave dependants in place.

New rows take ids hashed from their request id, so reruns and replays give
the same ids, and a result used twice (outcomes and next table) may simply
be recomputed rather than cached.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from comanda.functions.keys import user_cache_key, uuid_from
from comanda.functions.parse import parse_instant, parse_price, parse_whole
from comanda.functions.text import code_points, eq_exact, present
from comanda.operators.access import is_admin, signed_in

DEFAULT_TTL = 3600
PROFILES = ("relational", "document")


def _check_profile(profile: str) -> bool:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    return profile == "document"


def _filled(c: str, document: bool) -> Column:
    """A required text: present, and in the document rules also non-empty."""
    return F.col(c).isNotNull() & (F.col(c) != "") if document else F.col(c).isNotNull()


@dataclass
class Mutation:
    """Outcomes, the next version of each changed table, and the rows of those that only grew."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)
    extras: dict[str, DataFrame] = field(default_factory=dict)


def _ids(table: DataFrame, alias: str, *cols: str, copies: bool = False) -> DataFrame:
    """Ids of ``table`` with a found-flag, for existence checks.

    Accounts, restaurants and dishes have unique ids. Bookings and orders
    (``copies=True``) may hold exact copies of a row, so their distinct
    projected rows are taken, which are their distinct ids.
    """
    ids = table.select(F.col("id").alias(alias), *cols)
    return (ids.distinct() if copies else ids).withColumn(f"{alias}_found", F.lit(True))


def _found(alias: str) -> Column:
    return F.col(f"{alias}_found").isNotNull()


def _until(r: DataFrame, alias: str, lives: DataFrame | None) -> DataFrame:
    """Treat a row as missing before an earlier request created it and after one deleted it.

    ``lives`` (id, removed_seq and, if rows were created, created_seq) comes from the other
    requests of one log: each request then finds what it would find if they came one at a time.
    """
    return _outlived(r, alias, lives, lambda c: F.when(c, F.col(f"{alias}_found")), f"{alias}_found")


def _gone_with(r: DataFrame, alias: str, parent_col: str, lives: DataFrame | None) -> DataFrame:
    """Treat a row whose parent (``parent_col``) was deleted by an earlier request as missing.

    A deleted restaurant or account takes its dependants with it, so a later
    request naming one of them finds nothing.
    """
    return _outlived(r, parent_col, lives, lambda c: F.when(c, F.col(f"{alias}_found")), f"{alias}_found")


def _owner_until(r: DataFrame, lives: DataFrame | None) -> DataFrame:
    """An owner whose account an earlier request deleted no longer owns the row."""
    return _outlived(r, "_owner", lives, lambda c: F.when(c, F.col("_owner")), "_owner")


def _outlived(r: DataFrame, key: str, lives: DataFrame | None, keep, column: str) -> DataFrame:
    """``r`` with ``column`` emptied where the row that ``key`` names doesn't exist at the time of the request."""
    if lives is None:
        return r
    created = F.col("created_seq") if "created_seq" in lives.columns else F.lit(None).cast("bigint")
    span = lives.select(F.col("id").alias(key), created.alias("_from"), F.col("removed_seq").alias("_to"))
    alive = F.coalesce(F.col("seq") > F.col("_from"), F.lit(True)) & F.coalesce(F.col("seq") < F.col("_to"), F.lit(True))
    return r.join(span, key, "left").withColumn(column, keep(alive)).drop("_from", "_to")


def removed_rows(outcomes: DataFrame, reqs: DataFrame, key: str = "path_id") -> DataFrame:
    """``(id, removed_seq)`` of the rows deleted by accepted (200) delete requests."""
    return (outcomes.filter(F.col("status_code") == 200).select("request_id")
            .join(reqs.select("request_id", "seq", F.col(key).alias("id")), "request_id")
            .groupBy("id").agg(F.min("seq").alias("removed_seq")))


def _first_seq(reqs: DataFrame, key: str, eligible: Column, name: str = "_first") -> DataFrame:
    """Per key, the smallest seq among eligible requests, joined back."""
    firsts = reqs.filter(eligible).groupBy(key).agg(F.min("seq").alias(name))
    return reqs.join(firsts, key, "left")


def _after_first(name: str = "_first") -> Column:
    return F.col(name).isNotNull() & (F.col("seq") > F.col(name))


def _outcomes(reqs: DataFrame, status: Column, entity: Column, *extra: Column) -> DataFrame:
    s = status.cast("int")
    return reqs.select("request_id", s.alias("status_code"),
                       F.when(s.isin(200, 201), entity).alias("entity_id"), *extra)


def _accepted(outcomes: DataFrame, reqs: DataFrame, code: int) -> DataFrame:
    ok = outcomes.filter(F.col("status_code") == code).select("request_id")
    return reqs.join(ok, "request_id", "left_semi")


def _fold(accepted: DataFrame, key: str, fields: dict[str, Column]) -> DataFrame:
    """Per row key: each field's value from the last accepted request setting it."""
    aggs = [F.max_by(value, F.when(sets, F.col("seq"))).alias(name) for name, (value, sets) in fields.items()]
    aggs.append(F.max_by("request_ts", "seq").alias("_updated_at"))
    return accepted.groupBy(key).agg(*aggs)


def _patch(table: DataFrame, folded: DataFrame, names: list[str]) -> DataFrame:
    """Apply folded patches to ``table`` keeping its column order."""
    p = folded.select(F.col(folded.columns[0]).alias("id"),
                      *[F.col(n).alias(f"_new_{n}") for n in names], "_updated_at")
    joined = table.join(p, "id", "left")
    cols = []
    for c in table.columns:
        if c in names:
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(table.schema[c].dataType).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_updated_at"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def _deletions(ids: DataFrame, ts_col: str = "request_ts") -> DataFrame:
    """Cache deletion entries for changed or removed accounts."""
    return ids.select("request_id", user_cache_key("_account").alias("key"),
                      F.lit(None).cast("string").alias("value"), F.col(ts_col).alias("written_at"),
                      F.lit(DEFAULT_TTL).cast("bigint").alias("ttl_seconds"))


# --------------------------------------------------------------------------- accounts

def valid_account(document: bool = False) -> Column:
    """Whether a registration request describes an account that may be stored."""
    return F.coalesce(_filled("name", document) & _filled("email", document) & _filled("password", document)
                      & (code_points("name") <= 255) & (code_points("email") <= 255)
                      & F.col("role").isin("client", "admin"), F.lit(False))


def new_account_id() -> Column:
    return uuid_from(F.lit("app_users"), "request_id")


def new_accounts(accepted: DataFrame) -> DataFrame:
    """The accounts that accepted registration requests create."""
    return accepted.select(new_account_id().alias("id"), "name", "email", "password", "role",
                           F.col("request_ts").alias("created_at"), F.col("request_ts").alias("updated_at"))


def overlong_account_patch() -> Column:
    return (present("name") & (code_points("name") > 255)) | (present("email") & (code_points("email") > 255))


def patch_accounts(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """``users`` with the last value that accepted patches set for each field."""
    fields = ["name", "email", "password"]
    return _patch(users, _fold(accepted, "actor_id", {f: (F.col(f), present(f)) for f in fields}), fields)


def register_users(users: DataFrame, reqs: DataFrame, profile: str = "relational") -> Mutation:
    """POST /auth/register: 400 taken email, then 500 invalid, else 201.

    The first *valid* request for a free email claims it; earlier invalid
    requests for that email get 500 and every later one gets 400.
    """
    document = _check_profile(profile)
    if document:
        reqs = reqs.withColumn("role", F.coalesce("role", F.lit("client")))
    stored = (users.filter(F.col("email").isNotNull()).select("email").distinct()
              .withColumn("_stored", F.lit(True)))
    r = reqs.join(stored, "email", "left").withColumn("_valid", valid_account(document))
    r = _first_seq(r, "email", F.col("_valid") & F.col("_stored").isNull())
    status = (F.when(F.col("_stored").isNotNull() | _after_first(), 400)
              .when(~F.col("_valid"), 500).otherwise(201))
    r = r.withColumn("_status", status)
    outcomes = _outcomes(r, F.col("_status"), new_account_id())
    new_rows = new_accounts(r.filter(F.col("_status") == 201))
    return Mutation(outcomes, {"app_users": users.unionByName(new_rows)}, {"app_users": new_rows})


def update_users(users: DataFrame, reqs: DataFrame, removed: dict | None = None) -> Mutation:
    """PUT /auth/update: patches the actor's own account.

    401 no actor, 404 unknown actor, 500 when the patch sets an email held by
    another account at the start or set by an earlier accepted request of another, or a
    name or email over 255 code points; else 200. Role never changes.
    """
    accounts = _ids(users, "actor_id")
    holders = (users.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("_email_key"))
               .agg(F.count(F.lit(1)).alias("_holders"), F.min("id").alias("_holder")))
    sets_email = present("email")
    too_long = F.coalesce(overlong_account_patch(), F.lit(False))
    r = _until(reqs.join(accounts, "actor_id", "left"), "actor_id", (removed or {}).get("app_users"))
    # Most patches set no email; keys of their own keep them from meeting in one task.
    r = r.withColumn("_email_key", F.when(sets_email, F.col("email")).otherwise(F.col("request_id")))
    r = r.join(holders, "_email_key", "left")
    held_by_other = sets_email & F.coalesce(
        (F.col("_holders") > 1) | (F.col("_holder") != F.col("actor_id")), F.lit(False))
    base_ok = signed_in() & _found("actor_id") & ~too_long
    r = r.withColumn("_held", held_by_other)
    # The first accepted request that sets an email takes it for its account.
    takers = r.filter(base_ok & sets_email & ~F.col("_held")).groupBy("_email_key").agg(F.min_by("actor_id", "seq").alias("_taker"),
                                                                                        F.min("seq").alias("_first"))
    r = r.join(takers, "_email_key", "left")
    taken = sets_email & _after_first() & (F.col("_taker") != F.col("actor_id"))
    status = (F.when(~signed_in(), 401).when(~_found("actor_id"), 404)
              .when(too_long | F.col("_held") | F.coalesce(taken, F.lit(False)), 500).otherwise(200))
    r = r.withColumn("_status", status)
    outcomes = _outcomes(r, F.col("_status"), F.col("actor_id"))
    accepted = r.filter(F.col("_status") == 200)
    next_users = patch_accounts(users, accepted)
    deletions = _deletions(accepted.withColumn("_account", F.col("actor_id")))
    return Mutation(outcomes, {"app_users": next_users}, extras={"cache_entries": deletions})


def delete_users(users: DataFrame, reservations: DataFrame, food_orders: DataFrame,
                 restaurants: DataFrame, reqs: DataFrame, profile: str = "relational") -> Mutation:
    """DELETE /auth/delete/:id by admins: 401, 403, 404 (or deleted earlier), 200.

    Removing an account removes its bookings and orders; restaurants it owns
    stay, with ``owner_id`` set to null.
    """
    r = reqs.join(_ids(users, "path_id"), "path_id", "left")
    r = _first_seq(r, "path_id", signed_in() & is_admin() & _found("path_id"))
    status = (F.when(~signed_in(), 401).when(~is_admin(), 403)
              .when(~_found("path_id") | _after_first(), 404).otherwise(200))
    r = r.withColumn("_status", status)
    outcomes = _outcomes(r, F.col("_status"), F.col("path_id"))
    deleted = r.filter(F.col("_status") == 200).select("request_id", "request_ts",
                                                       F.col("path_id").alias("_account"))
    gone = deleted.select(F.col("_account").alias("_gone")).withColumn("_was_deleted", F.lit(True))
    next_users = users.join(gone, users["id"] == gone["_gone"], "left_anti")
    if _check_profile(profile):
        return Mutation(outcomes, {"app_users": next_users}, extras={"cache_entries": _deletions(deleted)})
    next_res = reservations.join(gone, reservations["user_id"] == gone["_gone"], "left_anti")
    next_orders = food_orders.join(gone, food_orders["user_id"] == gone["_gone"], "left_anti")
    joined = restaurants.join(gone, restaurants["owner_id"] == gone["_gone"], "left")
    next_rest = joined.select(*[
        (F.when(F.col("_was_deleted").isNotNull(), F.lit(None).cast("string")).otherwise(F.col("owner_id"))
         .alias("owner_id")) if c == "owner_id" else F.col(c) for c in restaurants.columns])
    return Mutation(outcomes,
                    {"app_users": next_users, "reservations": next_res, "food_orders": next_orders,
                     "restaurants": next_rest},
                    extras={"cache_entries": _deletions(deleted)})


# --------------------------------------------------------------------------- restaurants

def create_restaurants(restaurants: DataFrame, users: DataFrame, reqs: DataFrame,
                       removed: dict | None = None, profile: str = "relational") -> Mutation:
    """POST /restaurants by admins, who then own the venue: 401, 403, 500, 201."""
    document = _check_profile(profile)
    r = _until(reqs.join(_ids(users, "actor_id"), "actor_id", "left"), "actor_id", (removed or {}).get("app_users"))
    invalid = ~_filled("name", document) | ~_filled("address", document) | (code_points("name") > 100)
    if not document:
        invalid = invalid | ~_found("actor_id")
    status = F.when(~signed_in(), 401).when(~is_admin(), 403).when(invalid, 500).otherwise(201)
    r = r.withColumn("_status", status).withColumn("_new_id", uuid_from(F.lit("restaurants"), "request_id"))
    outcomes = _outcomes(r, F.col("_status"), F.col("_new_id"))
    new_rows = r.filter(F.col("_status") == 201).select(
        F.col("_new_id").alias("id"), "name", "address", F.col("actor_id").alias("owner_id"),
        F.col("request_ts").alias("created_at"), F.col("request_ts").alias("updated_at"))
    return Mutation(outcomes, {"restaurants": restaurants.unionByName(new_rows)}, {"restaurants": new_rows})


def _owner_or_admin() -> Column:
    return is_admin() | eq_exact(F.col("actor_id"), F.col("_owner"))


def update_restaurants(restaurants: DataFrame, reqs: DataFrame, removed: dict | None = None) -> Mutation:
    """PUT /restaurants/:id by the owner or an admin: 401, 404, 403, 500, 200."""
    r = reqs.join(_ids(restaurants, "path_id", F.col("owner_id").alias("_owner")), "path_id", "left")
    r = _until(r, "path_id", (removed or {}).get("restaurants"))
    r = _owner_until(r, (removed or {}).get("app_users"))
    status = (F.when(~signed_in(), 401).when(~_found("path_id"), 404)
              .when(~_owner_or_admin(), 403)
              .when(present("name") & (code_points("name") > 100), 500).otherwise(200))
    r = r.withColumn("_status", status)
    outcomes = _outcomes(r, F.col("_status"), F.col("path_id"))
    folded = _fold(r.filter(F.col("_status") == 200), "path_id", {
        "name": (F.col("name"), present("name")),
        "address": (F.col("address"), present("address")),
    })
    return Mutation(outcomes, {"restaurants": _patch(restaurants, folded, ["name", "address"])})


def delete_restaurants(restaurants: DataFrame, menus: DataFrame, reservations: DataFrame,
                       food_orders: DataFrame, reqs: DataFrame, profile: str = "relational",
                       removed: dict | None = None) -> Mutation:
    """DELETE /restaurants/:id by the owner or an admin, with its dependants."""
    r = reqs.join(_ids(restaurants, "path_id", F.col("owner_id").alias("_owner")), "path_id", "left")
    r = _until(r, "path_id", (removed or {}).get("restaurants"))
    r = _owner_until(r, (removed or {}).get("app_users"))
    r = _first_seq(r, "path_id", signed_in() & _found("path_id") & _owner_or_admin())
    status = (F.when(~signed_in(), 401).when(~_found("path_id") | _after_first(), 404)
              .when(~_owner_or_admin(), 403).otherwise(200))
    r = r.withColumn("_status", status)
    outcomes = _outcomes(r, F.col("_status"), F.col("path_id"))
    gone = r.filter(F.col("_status") == 200).select(F.col("path_id").alias("_gone"))
    if _check_profile(profile):
        return Mutation(outcomes, {"restaurants": restaurants.join(gone, restaurants["id"] == gone["_gone"],
                                                                   "left_anti")})
    tables = {
        "restaurants": restaurants.join(gone, restaurants["id"] == gone["_gone"], "left_anti"),
        "menus": menus.join(gone, menus["restaurant_id"] == gone["_gone"], "left_anti"),
        "reservations": reservations.join(gone, reservations["restaurant_id"] == gone["_gone"], "left_anti"),
        "food_orders": food_orders.join(gone, food_orders["restaurant_id"] == gone["_gone"], "left_anti"),
    }
    return Mutation(outcomes, tables)


# --------------------------------------------------------------------------- dishes

def create_menu_items(menus: DataFrame, restaurants: DataFrame, reqs: DataFrame,
                      removed: dict | None = None, profile: str = "relational") -> Mutation:
    """POST /menus by admins for an existing restaurant: 401, 403, 404, 500, 201."""
    document = _check_profile(profile)
    if document:
        reqs = reqs.withColumn("description", F.coalesce("description", F.lit("")))
    r = reqs.join(_ids(restaurants, "restaurant_id"), "restaurant_id", "left")
    r = _until(r, "restaurant_id", (removed or {}).get("restaurants"))
    price = parse_price("price")
    invalid = ~_filled("name", document) | (code_points("name") > 100) | price.isNull()
    status = (F.when(~signed_in(), 401).when(~is_admin(), 403).when(~_found("restaurant_id"), 404)
              .when(invalid, 500).otherwise(201))
    r = (r.withColumn("_status", status).withColumn("_price", price)
         .withColumn("_new_id", uuid_from(F.lit("menus"), "request_id")))
    outcomes = _outcomes(r, F.col("_status"), F.col("_new_id"),
                         F.when(F.col("_status") == 201, F.col("_price")).alias("price"))
    new_rows = r.filter(F.col("_status") == 201).select(
        F.col("_new_id").alias("id"), "name", "description", F.col("_price").alias("price"), "restaurant_id",
        F.col("request_ts").alias("created_at"), F.col("request_ts").alias("updated_at"))
    return Mutation(outcomes, {"menus": menus.unionByName(new_rows)}, {"menus": new_rows})


def update_menu_items(menus: DataFrame, reqs: DataFrame, profile: str = "relational",
                      removed: dict | None = None) -> Mutation:
    """PUT /menus/:id by admins: 401, 404, 403, 500, 200 (document: 403 before 404).

    Fields are set only from non-null, non-empty text; a price text of '0'
    is such a value and sets 0.00.
    """
    document = _check_profile(profile)
    r = reqs.join(_ids(menus, "path_id", F.col("restaurant_id").alias("_rid")), "path_id", "left")
    r = _until(r, "path_id", (removed or {}).get("menus"))
    r = _gone_with(r, "path_id", "_rid", (removed or {}).get("restaurants"))
    price = parse_price("price")
    invalid = (present("name") & (code_points("name") > 100)) | (present("price") & price.isNull())
    status = F.when(~signed_in(), 401)
    if document:
        status = status.when(~is_admin(), 403).when(~_found("path_id"), 404)
    else:
        status = status.when(~_found("path_id"), 404).when(~is_admin(), 403)
    status = status.when(invalid, 500).otherwise(200)
    r = r.withColumn("_status", status).withColumn("_price", price)
    outcomes = _outcomes(r, F.col("_status"), F.col("path_id"))
    folded = _fold(r.filter(F.col("_status") == 200), "path_id", {
        "name": (F.col("name"), present("name")),
        "description": (F.col("description"), present("description")),
        "price": (F.col("_price"), present("price")),
    })
    return Mutation(outcomes, {"menus": _patch(menus, folded, ["name", "description", "price"])})


def delete_menu_items(menus: DataFrame, reqs: DataFrame, profile: str = "relational",
                      removed: dict | None = None) -> Mutation:
    """DELETE /menus/:id by admins: 401, 404 (or deleted earlier), 403, 200 (document: 403 first)."""
    document = _check_profile(profile)
    r = reqs.join(_ids(menus, "path_id", F.col("restaurant_id").alias("_rid")), "path_id", "left")
    r = _until(r, "path_id", (removed or {}).get("menus"))
    r = _gone_with(r, "path_id", "_rid", (removed or {}).get("restaurants"))
    r = _first_seq(r, "path_id", signed_in() & _found("path_id") & is_admin())
    missing = ~_found("path_id") | _after_first()
    status = F.when(~signed_in(), 401)
    if document:
        status = status.when(~is_admin(), 403).when(missing, 404).otherwise(200)
    else:
        status = status.when(missing, 404).when(~is_admin(), 403).otherwise(200)
    r = r.withColumn("_status", status)
    outcomes = _outcomes(r, F.col("_status"), F.col("path_id"))
    gone = r.filter(F.col("_status") == 200).select(F.col("path_id").alias("_gone"))
    return Mutation(outcomes, {"menus": menus.join(gone, menus["id"] == gone["_gone"], "left_anti")})


# --------------------------------------------------------------------------- bookings and orders

def create_reservations(reservations: DataFrame, restaurants: DataFrame, users: DataFrame,
                        reqs: DataFrame, removed: dict | None = None, profile: str = "relational") -> Mutation:
    """POST /reservations for the signed-in user: 401, 404, 500, 201.

    Capacity is not checked: a full slot is still booked. Each accepted
    booking also yields a +1 slot change for live availability.
    """
    r = (reqs.join(_ids(restaurants, "restaurant_id"), "restaurant_id", "left")
         .join(_ids(users, "actor_id"), "actor_id", "left"))
    r = _until(_until(r, "restaurant_id", (removed or {}).get("restaurants")), "actor_id",
               (removed or {}).get("app_users"))
    date, guests = parse_instant("date"), parse_whole("guests")
    invalid = date.isNull() | guests.isNull()
    if not _check_profile(profile):
        invalid = invalid | ~_found("actor_id")
    status = (F.when(~signed_in(), 401).when(~_found("restaurant_id"), 404)
              .when(invalid, 500).otherwise(201))
    r = (r.withColumn("_status", status).withColumn("_date", date).withColumn("_guests", guests)
         .withColumn("_new_id", uuid_from(F.lit("reservations"), "request_id")))
    ok = F.col("_status") == 201
    outcomes = _outcomes(r, F.col("_status"), F.col("_new_id"),
                         F.when(ok, F.col("_date")).alias("date"), F.when(ok, F.col("_guests")).alias("guests"))
    accepted = r.filter(ok)
    new_rows = accepted.select(
        F.col("_new_id").alias("id"), F.col("actor_id").alias("user_id"), "restaurant_id",
        F.col("_date").alias("date"), F.col("_guests").alias("guests"),
        F.col("request_ts").alias("created_at"), F.col("request_ts").alias("updated_at"))
    changes = accepted.select("request_id", "seq", "request_ts", "restaurant_id", F.col("_date").alias("date"),
                              F.col("_new_id").alias("reservation_id"), F.lit(1).alias("delta"))
    return Mutation(outcomes, {"reservations": reservations.unionByName(new_rows)}, {"reservations": new_rows},
                    {"slot_changes": changes})


def cancel_reservations(reservations: DataFrame, reqs: DataFrame, removed: dict | None = None) -> Mutation:
    """DELETE /reservations/:id by any signed-in user: 401, 404, 200.

    Ownership is not checked. Each cancellation yields a -1 slot change.
    """
    slots = _ids(reservations, "path_id", F.col("restaurant_id").alias("_rid"), F.col("date").alias("_date"),
                 F.col("user_id").alias("_uid"), copies=True)
    r = _until(reqs.join(slots, "path_id", "left"), "path_id", (removed or {}).get("reservations"))
    r = _gone_with(r, "path_id", "_rid", (removed or {}).get("restaurants"))
    r = _gone_with(r, "path_id", "_uid", (removed or {}).get("app_users"))
    r = _first_seq(r, "path_id", signed_in() & _found("path_id"))
    status = F.when(~signed_in(), 401).when(~_found("path_id") | _after_first(), 404).otherwise(200)
    r = r.withColumn("_status", status)
    outcomes = _outcomes(r, F.col("_status"), F.col("path_id"))
    accepted = r.filter(F.col("_status") == 200)
    gone = accepted.select(F.col("path_id").alias("_gone"))
    changes = accepted.select("request_id", "seq", "request_ts", F.col("_rid").alias("restaurant_id"),
                              F.col("_date").alias("date"), F.col("path_id").alias("reservation_id"),
                              F.lit(-1).alias("delta"))
    return Mutation(outcomes,
                    {"reservations": reservations.join(gone, reservations["id"] == gone["_gone"], "left_anti")},
                    extras={"slot_changes": changes})


def create_orders(food_orders: DataFrame, restaurants: DataFrame, users: DataFrame, reqs: DataFrame,
                  removed: dict | None = None, profile: str = "relational") -> Mutation:
    """POST /orders for the signed-in user: 401, 404, 500, 201; status 'pendiente'."""
    r = (reqs.join(_ids(restaurants, "restaurant_id"), "restaurant_id", "left")
         .join(_ids(users, "actor_id"), "actor_id", "left"))
    r = _until(_until(r, "restaurant_id", (removed or {}).get("restaurants")), "actor_id",
               (removed or {}).get("app_users"))
    actor_missing = F.lit(False) if _check_profile(profile) else ~_found("actor_id")
    status = (F.when(~signed_in(), 401).when(~_found("restaurant_id"), 404)
              .when(actor_missing, 500).otherwise(201))
    r = (r.withColumn("_status", status)
         .withColumn("_new_id", uuid_from(F.lit("food_orders"), "request_id")))
    outcomes = _outcomes(r, F.col("_status"), F.col("_new_id"))
    new_rows = r.filter(F.col("_status") == 201).select(
        F.col("_new_id").alias("id"), F.col("actor_id").alias("user_id"), "restaurant_id",
        F.lit("pendiente").alias("status"),
        F.col("request_ts").alias("created_at"), F.col("request_ts").alias("updated_at"))
    return Mutation(outcomes, {"food_orders": food_orders.unionByName(new_rows)}, {"food_orders": new_rows})


def cancel_orders(food_orders: DataFrame, reqs: DataFrame, removed: dict | None = None) -> Mutation:
    """DELETE /orders/:id by the order's own user only: 401, 404, 403, 200."""
    r = reqs.join(_ids(food_orders, "path_id", F.col("user_id").alias("_owner"),
                       F.col("restaurant_id").alias("_rid"), copies=True), "path_id", "left")
    r = _until(r, "path_id", (removed or {}).get("food_orders"))
    r = _gone_with(r, "path_id", "_rid", (removed or {}).get("restaurants"))
    r = _gone_with(r, "path_id", "_owner", (removed or {}).get("app_users"))
    owner = eq_exact(F.col("actor_id"), F.col("_owner"))
    r = _first_seq(r, "path_id", signed_in() & _found("path_id") & owner)
    status = (F.when(~signed_in(), 401).when(~_found("path_id") | _after_first(), 404)
              .when(~owner, 403).otherwise(200))
    r = r.withColumn("_status", status)
    outcomes = _outcomes(r, F.col("_status"), F.col("path_id"))
    gone = r.filter(F.col("_status") == 200).select(F.col("path_id").alias("_gone"))
    return Mutation(outcomes,
                    {"food_orders": food_orders.join(gone, food_orders["id"] == gone["_gone"], "left_anti")})


# --------------------------------------------------------------------------- previews

def cascade_delete_preview(reqs: DataFrame, restaurants: DataFrame, users: DataFrame, menus: DataFrame,
                           reservations: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Rows that would go with each requested restaurant or account deletion.

    Counts are pre-aggregated per parent key before joining to the requests,
    so a hot parent costs one row, not all of its children.
    """
    def per_key(df: DataFrame, key: str, name: str) -> DataFrame:
        return (df.select("id", F.col(key).alias("target_id")).distinct()
                .groupBy("target_id").agg(F.count(F.lit(1)).alias(name)))

    rest_req = (reqs.filter(F.col("route") == "DELETE /restaurants/:id")
                .join(restaurants.select(F.col("id").alias("path_id")).distinct(), "path_id", "left_semi")
                .select("request_id", F.col("path_id").alias("target_id")))
    rest = (rest_req.join(per_key(menus, "restaurant_id", "menus"), "target_id", "left")
            .join(per_key(reservations, "restaurant_id", "reservations"), "target_id", "left")
            .join(per_key(food_orders, "restaurant_id", "orders"), "target_id", "left")
            .withColumn("owned_restaurants", F.lit(0).cast("bigint")))
    user_req = (reqs.filter(F.col("route") == "DELETE /auth/delete/:id")
                .join(users.select(F.col("id").alias("path_id")).distinct(), "path_id", "left_semi")
                .select("request_id", F.col("path_id").alias("target_id")))
    owned = (restaurants.filter(F.col("owner_id").isNotNull()).select("id", F.col("owner_id").alias("target_id"))
             .groupBy("target_id").agg(F.count(F.lit(1)).alias("owned_restaurants")))
    acct = (user_req.withColumn("menus", F.lit(0).cast("bigint"))
            .join(per_key(reservations, "user_id", "reservations"), "target_id", "left")
            .join(per_key(food_orders, "user_id", "orders"), "target_id", "left")
            .join(owned, "target_id", "left"))
    cols = ["request_id", "target_id"] + [
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("menus", "reservations", "orders", "owned_restaurants")]
    return rest.select(*cols).unionByName(acct.select(*cols))
