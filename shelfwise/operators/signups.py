"""Registration as a whole: accounts with their cart, first phone and address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import is_blank, norm_action, trim_ws
from shelfwise.functions.windows import global_position
from shelfwise.operators.customers import normalize_phones, register_customers
from shelfwise.sources.tables import Store

# Text, one '@' and two or more non-empty parts joined by dots.
SIGNUP_EMAIL = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$"


def process_signups(store: Store, since: str, as_of: str) -> dict[str, DataFrame]:
    """Admit the accounts created from ``since`` on, in order, against the earlier ones.

    An admitted customer gets an id above every stored one, an empty cart,
    the first phone they asked to add (as primary, Mobile by default) and
    their first address (as default, in Egypt and of type Home by default),
    unless it lacks its first line or city. Returns ``outcome``, the new
    rows of each table and the ``rejected`` sign-ups.
    """
    new = F.col("created_at") >= F.lit(since).cast("date").cast("timestamp_ntz")
    waiting = global_position(store.customers.where(new), [F.col("created_at"), F.col("customer_id")], "seq")
    stored = store.customers.where(~new)
    result = register_customers(store, waiting.select("seq", "username", "first_name", "last_name", "email"), as_of,
                                existing=stored, email_pattern=SIGNUP_EMAIL)
    top = F.coalesce(store.customers.select(F.max("customer_id")).scalar(), F.lit(0))
    judged = result["outcome"].select("seq", "status", "reason").join(
        waiting.select("seq", F.col("customer_id").alias("signup_id")), "seq").withColumn("customer_id", top + F.col("seq"))

    asked = store.account_requests.where(norm_action("action") == "add_phone").groupBy(F.col("customer_id").alias("signup_id")).agg(
        F.min_by(F.struct("phone_number", "phone_type"), F.struct("requested_at", "request_id")).alias("p"))
    phones = normalize_phones(asked.select("signup_id", "p.*")).where(F.col("phone_number").rlike("[0-9]"))
    lives = store.customer_addresses
    first = lives.groupBy(F.col("customer_id").alias("signup_id")).agg(F.min_by(
        F.struct(*[c for c in lives.columns if c != "customer_id"]), "address_id").alias("a"))
    addresses = first.select("signup_id", "a.*").where(~is_blank("address_line1") & ~is_blank("city"))
    accepted = F.col("status") == "accepted"
    every = judged.join(phones, "signup_id", "left").join(addresses, "signup_id", "left").checkpoint()

    def given(column: str, default: str) -> F.Column:
        return F.coalesce(F.when(~is_blank(column), trim_ws(column)), F.lit(default)).alias(column)

    admitted = every.where(accepted)
    people = waiting.select(F.col("customer_id").alias("signup_id"), *(
        trim_ws(c).alias(c) for c in ("username", "first_name", "last_name", "email")), "created_at", "last_login")
    return {
        "outcome": every.select(
            "signup_id", "status", "reason", F.when(accepted, F.col("phone_number")).alias("phone"),
            F.when(accepted, F.col("address_id").isNotNull()).alias("has_address")),
        "customers": stored.unionByName(admitted.select("signup_id", "customer_id").join(people, "signup_id").drop("signup_id")),
        "shopping_cart": admitted.select(F.col("customer_id").alias("cart_id"), "customer_id"),
        "customer_phones": admitted.where("phone_number is not null").select(
            F.col("seq").cast("bigint").alias("phone_id"), "customer_id", "phone_number", given("phone_type", "Mobile"),
            F.lit(True).alias("is_primary")),
        "customer_addresses": admitted.where("address_id is not null").select(
            "address_id", "customer_id", "address_line1", "address_line2", "city", "state", given("country", "Egypt"),
            "postal_code", given("address_type", "Home"), F.lit(True).alias("is_default")),
        "rejected": every.where(~accepted).select("signup_id", "reason"),
    }
