"""Data rules: validation of stored rows, orphans and duplicate values.

Every rule is a column; the violations of a row are collected into a sorted
``errors`` array with ``array_compact`` over ``when`` expressions, so one
pass over the table checks all rules. Existence rules are joins against the
distinct parent ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from comanda.functions.text import code_points, collapse_spaces, strip_lower

ROLES = ("client", "admin")


def _errors(*rules: tuple[str, Column]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))


def _with_verdict(df: DataFrame, errors: Column) -> DataFrame:
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def _parent_flag(child: DataFrame, fk: str, parent: DataFrame, flag: str) -> DataFrame:
    ids = parent.select(F.col("id").alias(fk)).distinct().withColumn(flag, F.lit(True))
    return child.join(ids, fk, "left")


def _missing(c: str, profile: str) -> Column:
    """Null, or in the document rules also the empty string."""
    if profile == "document":
        return F.col(c).isNull() | (F.col(c) == "")
    return F.col(c).isNull()


def validate_users(users: DataFrame, profile: str = "relational") -> DataFrame:
    """Account rules; the stored uniqueness rule on email is exact.

    In the document rules a missing role defaults to 'client' and empty
    required strings count as missing.
    """
    dup = (users.filter(F.col("email").isNotNull()).groupBy("email")
           .agg(F.count(F.lit(1)).alias("_holders")))
    u = users.join(dup, "email", "left")
    role = F.coalesce(F.col("role"), F.lit("client")) if profile == "document" else F.col("role")
    errors = _errors(
        ("name_missing", _missing("name", profile)),
        ("name_too_long", code_points("name") > 255),
        ("email_missing", _missing("email", profile)),
        ("email_too_long", code_points("email") > 255),
        ("email_duplicate", F.coalesce(F.col("_holders") > 1, F.lit(False))),
        ("password_missing", _missing("password", profile)),
        ("role_missing", role.isNull()),
        ("role_invalid", role.isNotNull() & ~role.isin(*ROLES)),
    )
    return _with_verdict(u, errors).drop("_holders")


def validate_restaurants(restaurants: DataFrame, users: DataFrame, profile: str = "relational") -> DataFrame:
    r = _parent_flag(restaurants, "owner_id", users, "_owner_found")
    errors = _errors(
        ("name_missing", _missing("name", profile)),
        ("name_too_long", code_points("name") > 100),
        ("address_missing", _missing("address", profile)),
        ("owner_missing", F.col("owner_id").isNull()),
        ("owner_unknown", F.col("owner_id").isNotNull() & F.col("_owner_found").isNull()),
    )
    return _with_verdict(r, errors).drop("_owner_found")


def validate_menus(menus: DataFrame, restaurants: DataFrame, profile: str = "relational") -> DataFrame:
    m = _parent_flag(menus, "restaurant_id", restaurants, "_rest_found")
    errors = _errors(
        ("name_missing", _missing("name", profile)),
        ("name_too_long", code_points("name") > 100),
        ("price_missing", F.col("price").isNull()),
        ("restaurant_unknown", F.col("_rest_found").isNull()),
    )
    return _with_verdict(m, errors).drop("_rest_found")


def _counted_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of exact copies of each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def validate_reservations(reservations: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    r = _counted_copies(reservations)
    r = _parent_flag(r, "user_id", users, "_user_found")
    r = _parent_flag(r, "restaurant_id", restaurants, "_rest_found")
    errors = _errors(("user_unknown", F.col("_user_found").isNull()),
                     ("restaurant_unknown", F.col("_rest_found").isNull()))
    return _with_verdict(r, errors).drop("_user_found", "_rest_found")


def validate_orders(food_orders: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    o = _counted_copies(food_orders)
    o = _parent_flag(o, "user_id", users, "_user_found")
    o = _parent_flag(o, "restaurant_id", restaurants, "_rest_found")
    errors = _errors(("user_unknown", F.col("_user_found").isNull()),
                     ("restaurant_unknown", F.col("_rest_found").isNull()),
                     ("status_missing", F.col("status").isNull()))
    return _with_verdict(o, errors).drop("_user_found", "_rest_found")


# The six one-to-many links: (child table, foreign key, parent table).
LINKS = (
    ("restaurants", "owner_id", "app_users"),
    ("reservations", "user_id", "app_users"),
    ("food_orders", "user_id", "app_users"),
    ("menus", "restaurant_id", "restaurants"),
    ("reservations", "restaurant_id", "restaurants"),
    ("food_orders", "restaurant_id", "restaurants"),
)


def check_references(child: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
    """Child rows with a ``_parent_found`` flag for their foreign key."""
    return _parent_flag(child, fk, parent, "_parent_found") \
        .withColumn("_parent_found", F.col("_parent_found").isNotNull())


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Children, orphans and null keys for each of the six links."""
    parts = []
    for child, fk, parent in LINKS:
        c = tables[child].select("id", fk).distinct()
        flagged = check_references(c, fk, tables[parent])
        parts.append(flagged.agg(
            F.count(F.when(F.col(fk).isNotNull(), 1)).alias("children"),
            F.count(F.when(F.col(fk).isNotNull() & ~F.col("_parent_found"), 1)).alias("orphans"),
            F.count(F.when(F.col(fk).isNull(), 1)).alias("null_keys"),
        ).select(F.lit(f"{child}.{fk}").alias("link"), "children", "orphans", "null_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Emails held by several accounts after trimming and lower-casing.

    Two aggregates: first per raw email (its holders), then per normalized
    email, so no group collects more than its distinct raw spellings.
    """
    raw = (users.filter(F.col("email").isNotNull())
           .groupBy("email").agg(F.count(F.lit(1)).alias("_n"), F.collect_list("id").alias("_ids"))
           .withColumn("email_norm", strip_lower("email")))
    return (raw.groupBy("email_norm")
            .agg(F.sum("_n").cast("bigint").alias("accounts"), F.count(F.lit(1)).alias("exact_groups"),
                 F.max(F.col("_n") > 1).alias("exact_conflict"),
                 F.array_sort(F.flatten(F.collect_list("_ids"))).alias("ids"))
            .filter(F.col("accounts") >= 2))


def duplicate_dishes(menus: DataFrame) -> DataFrame:
    """Dishes of one restaurant whose names match apart from case and spacing."""
    m = menus.withColumn("name_norm", collapse_spaces("name")).filter(F.col("name_norm").isNotNull())
    return (m.groupBy("restaurant_id", "name_norm")
            .agg(F.count(F.lit(1)).alias("dishes"), F.array_sort(F.collect_list("id")).alias("ids"),
                 F.count_distinct("price").alias("distinct_prices"))
            .filter(F.col("dishes") >= 2))


def category_catalog_counts(products: DataFrame) -> DataFrame:
    """Products per exact category, flagging case and spacing variants."""
    counts = products.groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    norm = (counts.filter(F.col("category").isNotNull())
            .groupBy(F.lower(F.trim("category")).alias("_norm")).agg(F.count(F.lit(1)).alias("_spellings")))
    joined = counts.join(norm, F.lower(F.trim(counts["category"])) == norm["_norm"], "left")
    return joined.select("category", "products",
                         F.coalesce(F.col("_spellings") > 1, F.lit(False)).alias("variant_of_other"))
