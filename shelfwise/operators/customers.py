"""Bulk customer maintenance: registration, profile changes, contacts, logins.

Request tables carry a unique, ordered ``seq``; each request is either
applied or lands in ``rejected`` with the first reason that applies. New
rows get ids ``current max id + seq`` (deterministic, without a global
numbering pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.claims import claim_in_order
from shelfwise.functions.text import ci_ai_key, is_blank, shop_key, trim_ws
from shelfwise.sources.schemas import PHONE_SCHEMA
from shelfwise.sources.tables import Store

# An email: one '@' with text before it, no white space, and a domain
# with a dot between non-empty parts.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def _top_id(df: DataFrame, column: str) -> F.Column:
    """The current largest id, as a scalar subquery (0 for an empty table)."""
    return F.coalesce(df.select(F.max(column)).scalar(), F.lit(0))


def _match_key(c) -> F.Column:
    return ci_ai_key(trim_ws(c))


def register_customers(store: Store, requests: DataFrame, as_of: str,
                       existing: DataFrame | None = None, email_pattern: str = EMAIL_PATTERN) -> dict[str, DataFrame]:
    """Admit account requests in ``seq`` order.

    Fields are trimmed. Reasons: ``missing_field`` (user name, first or last
    name or email blank), ``bad_email``, ``taken`` (user name or email equal,
    ignoring case and accents, to an existing account's or an earlier
    accepted request's). A rejected request blocks nothing. Accepted
    requests become customers with id ``max id + seq`` and an empty cart.
    """
    existing = store.customers if existing is None else existing
    fields = ("username", "first_name", "last_name", "email")
    req = requests.select("seq", *[trim_ws(c).alias(c) for c in fields])
    missing = F.lit(False)
    for c in fields:
        missing = missing | is_blank(c)
    req = req.withColumn("reason", F.when(missing, "missing_field").when(
        ~F.col("email").rlike(email_pattern), "bad_email"))
    valid = req.where(F.col("reason").isNull()).select(
        "seq", _match_key("username").alias("_u"), _match_key("email").alias("_e"))
    held_u = existing.select(_match_key("username").alias("_u")).distinct().withColumn("_held_u", F.lit(True))
    held_e = existing.select(_match_key("email").alias("_e")).distinct().withColumn("_held_e", F.lit(True))
    valid = valid.join(held_u, "_u", "left").join(held_e, "_e", "left")
    free = valid.where(F.col("_held_u").isNull() & F.col("_held_e").isNull())
    claims = claim_in_order(free.select("seq", "_u", "_e"), ["_u", "_e"])
    judged = req.join(claims, "seq", "left").withColumn(
        "reason", F.coalesce("reason", F.when(~F.coalesce("accepted", F.lit(False)), F.lit("taken"))))
    top = _top_id(existing, "customer_id")
    stamp = F.lit(as_of).cast("date").cast("timestamp_ntz")
    outcome = judged.select(
        "seq", F.when(F.col("reason").isNull(), top + F.col("seq")).alias("customer_id"),
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"), "reason",
        *fields)
    accepted = outcome.where(F.col("status") == "accepted")
    new_customers = accepted.select(
        "customer_id", *fields, stamp.alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("last_login"))
    carts = accepted.select(F.col("customer_id").alias("cart_id"), "customer_id", stamp.alias("created_at"),
                            stamp.alias("updated_at"))
    return {"outcome": outcome.select("seq", "customer_id", "status", "reason"),
            "customers": existing.unionByName(new_customers), "shopping_cart": carts,
            "rejected": outcome.where(F.col("status") == "rejected").select("seq", "reason")}


def update_profiles(store: Store, requests: DataFrame) -> dict[str, DataFrame]:
    """Apply name and email changes (``seq, customer_id, first_name, last_name, email``).

    All three fields are required (trimmed); the email format is not
    checked, but it must stay unique: it may not equal another account's
    current email or an email taken by an earlier accepted change.
    Requests for unknown customers are rejected; for a customer the last
    accepted change wins.
    """
    customers = store.customers
    fields = ("first_name", "last_name", "email")
    req = requests.select("seq", "customer_id", *[trim_ws(c).alias(c) for c in fields])
    missing = is_blank("first_name") | is_blank("last_name") | is_blank("email")
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    req = req.join(known, "customer_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "unknown_customer").when(missing, "missing_field")).drop("_known")
    others = customers.select(F.col("customer_id").alias("_owner"), _match_key("email").alias("_e"))
    cand = req.where(F.col("reason").isNull()).select("seq", "customer_id", _match_key("email").alias("_e"))
    clash = cand.join(others, "_e").where(F.col("_owner") != F.col("customer_id")).select("seq").distinct()
    free = cand.join(clash, "seq", "left_anti")
    # A customer's repeated requests for one email are one claim, made by the first of them.
    own = free.groupBy("customer_id", "_e").agg(F.min("seq").alias("_first"))
    claims = free.join(own, ["customer_id", "_e"]).join(
        claim_in_order(own.select(F.col("_first").alias("seq"), "_e"), ["_e"]).withColumnRenamed("seq", "_first"),
        "_first").select("seq", "accepted")
    judged = req.join(claims, "seq", "left").withColumn(
        "reason", F.coalesce("reason", F.when(~F.coalesce("accepted", F.lit(False)), F.lit("email_taken"))))
    winners = judged.where(F.col("reason").isNull()).groupBy("customer_id").agg(
        F.max_by(F.struct(*fields), F.col("seq")).alias("_new"))
    updated = customers.join(winners, "customer_id", "left").select(
        *[F.coalesce(F.col(f"_new.{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in customers.columns])
    return {"outcome": judged.select("seq", "customer_id", F.col("reason").isNull().alias("accepted"), "reason"),
            "customers": updated}


def add_phones(store: Store, requests: DataFrame, phones: DataFrame | None = None) -> dict[str, DataFrame]:
    """Append phone numbers (``seq, customer_id, phone_number, phone_type``).

    Numbers are cleaned as in :func:`normalize_phones`. A number without a
    digit or an unknown customer rejects. New phones are never primary; the
    type defaults to Mobile.
    """
    spark = store.spark
    phones = phones if phones is not None else spark.createDataFrame([], PHONE_SCHEMA)
    known = store.customers.select("customer_id", F.lit(True).alias("_known"))
    digits = F.coalesce(F.col("phone_number").rlike("[0-9]"), F.lit(False))
    req = normalize_phones(requests).join(known, "customer_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "unknown_customer").when(~digits, "blank_number"))
    top = _top_id(phones, "phone_id")
    new = req.where(F.col("reason").isNull()).select(
        (top + F.col("seq")).alias("phone_id"), "customer_id", "phone_number",
        F.coalesce(F.when(~is_blank("phone_type"), trim_ws("phone_type")), F.lit("Mobile")).alias("phone_type"),
        F.lit(False).alias("is_primary"))
    return {"phones": phones.unionByName(new), "added": new,
            "rejected": req.where(F.col("reason").isNotNull()).select("seq", "reason")}


def add_addresses(store: Store, requests: DataFrame) -> dict[str, DataFrame]:
    """Append addresses; line 1 and city are required. Country defaults to
    Egypt and type to Home; a new address is never the default."""
    addresses = store.customer_addresses
    known = store.customers.select("customer_id", F.lit(True).alias("_known"))
    req = requests.join(known, "customer_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "unknown_customer")
        .when(is_blank("address_line1") | is_blank("city"), "missing_field"))
    top = _top_id(addresses, "address_id")

    def opt(c):
        return F.when(~is_blank(c), trim_ws(c))

    new = req.where(F.col("reason").isNull()).select(
        (top + F.col("seq")).alias("address_id"), "customer_id", trim_ws("address_line1").alias("address_line1"),
        opt("address_line2").alias("address_line2"), trim_ws("city").alias("city"), opt("state").alias("state"),
        F.coalesce(opt("country"), F.lit("Egypt")).alias("country"), opt("postal_code").alias("postal_code"),
        F.coalesce(opt("address_type"), F.lit("Home")).alias("address_type"), F.lit(False).alias("is_default"))
    return {"customer_addresses": addresses.unionByName(new), "added": new,
            "rejected": req.where(F.col("reason").isNotNull()).select("seq", "reason")}


# Owned rows per kind: (table, id column, column of orders referring to it, default flag).
_OWNED = {"address": ("customer_addresses", "address_id", "shipping_address_id", "is_default"),
          "card": ("payment_methods", "payment_id", "payment_id", "is_default"),
          "phone": ("customer_phones", "phone_id", None, "is_primary")}


def delete_owned(store: Store, kind: str, requests: DataFrame) -> dict[str, DataFrame]:
    """Delete addresses, cards or phones (``seq, customer_id, id``) that customers own.

    Refused: an id the customer does not own (``not_owned``) or one that an
    order uses (``in_use``).
    """
    table, id_col, order_col, _ = _OWNED[kind]
    rows = store[table]
    owners = rows.select(F.col(id_col).alias("id"), F.col("customer_id").alias("_owner"))
    req = requests.join(owners, "id", "left")
    if order_col is not None:
        used = store.customer_orders.select(F.col(order_col).alias("id")).distinct().withColumn("_used", F.lit(True))
        req = req.join(used, "id", "left")
    else:
        req = req.withColumn("_used", F.lit(None).cast("boolean"))
    req = req.withColumn(
        "reason", F.when(F.col("_owner").isNull() | (F.col("_owner") != F.col("customer_id")), "not_owned")
        .when(F.col("_used"), "in_use"))
    gone = req.where(F.col("reason").isNull()).select(F.col("id").alias(id_col)).distinct()
    outcome = req.select("seq", "customer_id", "id", F.when(F.col("reason").isNull(), "deleted")
                         .otherwise("refused").alias("outcome"), "reason")
    return {"outcome": outcome, table: rows.join(gone, id_col, "left_anti").select(*rows.columns)}


def set_default(store: Store, kind: str, requests: DataFrame) -> dict[str, DataFrame]:
    """Make one address, card or phone (``seq, customer_id, id``) the customer's only default.

    Per customer the last request wins. All the customer's default flags are
    cleared; the chosen row is flagged only if the customer owns it, so a
    foreign or unknown choice leaves no default.
    """
    table, id_col, _, flag = _OWNED[kind]
    rows = store[table]
    chosen = requests.groupBy("customer_id").agg(F.max_by(F.struct("id"), "seq").alias("_chosen"))
    picked = F.coalesce(F.col(id_col) == F.col("_chosen.id"), F.lit(False))
    out = rows.join(chosen, "customer_id", "left").withColumn(
        flag, F.when(F.col("_chosen").isNull(), F.col(flag)).otherwise(picked))
    return {table: out.select(*rows.columns), "chosen": chosen}


def record_logins(store: Store, logins: DataFrame, kind: str = "customer") -> DataFrame:
    """Latest login per account from a log of successful logins (``ts, username``).

    User names match as the shop compares them (case, accents and trailing
    spaces ignored); the stored last login is kept when it is later.
    """
    accounts = store.customers if kind == "customer" else store["administrators"]
    id_col = "customer_id" if kind == "customer" else "admin_id"
    latest = logins.groupBy(shop_key("username").alias("_u")).agg(F.max("ts").alias("_ts"))
    joined = accounts.withColumn("_u", shop_key("username")).join(latest, "_u", "left")
    return joined.select(id_col, "username", F.greatest("last_login", "_ts").alias("last_login"))


def normalize_card_numbers(store: Store) -> DataFrame:
    """Card numbers as the entry mask cleans them: ASCII digits only, at most
    sixteen, shown in groups of four."""
    digits = F.substring(F.regexp_replace("card_number", "[^0-9]", ""), 1, 16)
    formatted = F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1 ")
    return store.payment_methods.select("payment_id", digits.alias("digits"), formatted.alias("formatted"))


NORMALIZE_CARD_NUMBERS_SQL = """
SELECT payment_id, d AS digits, trim(regexp_replace(d, '([0-9]{4})', '\\1 ', 'g')) AS formatted
FROM (SELECT payment_id, substr(regexp_replace(card_number, '[^0-9]', '', 'g'), 1, 16) AS d FROM payment_methods)
"""


def normalize_phones(phones: DataFrame) -> DataFrame:
    """Phone numbers as the entry mask cleans them: digits and '+' only,
    with a leading '+'."""
    kept = F.regexp_replace("phone_number", "[^0-9+]", "")
    cleaned = F.when(kept.startswith("+"), kept).otherwise(F.concat(F.lit("+"), kept))
    return phones.withColumn("phone_number", cleaned)


def dedupe_customers(store: Store) -> DataFrame:
    """Accounts whose user name or email collides with an earlier account's.

    Compared after trimming white space, ignoring case and accents. Reports
    the smallest colliding id and the field (user name before email).
    """
    c = store.customers.select("customer_id", _match_key("username").alias("_u"), _match_key("email").alias("_e"))
    first_u = c.groupBy("_u").agg(F.min("customer_id").alias("_fu"))
    first_e = c.groupBy("_e").agg(F.min("customer_id").alias("_fe"))
    j = c.join(first_u, "_u").join(first_e, "_e")
    hit_u = F.col("_fu") < F.col("customer_id")
    hit_e = F.col("_fe") < F.col("customer_id")
    first = F.least(F.when(hit_u, F.col("_fu")), F.when(hit_e, F.col("_fe")))
    return j.where(hit_u | hit_e).select(
        "customer_id", first.alias("first_customer_id"),
        F.when(hit_u, "username").otherwise("email").alias("field"))
