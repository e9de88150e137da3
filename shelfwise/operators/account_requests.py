"""Applying a log of customers' account requests: profiles, phones, defaults and deletions in turn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.claims import hold_in_order
from shelfwise.functions.text import is_blank, shop_key, trim_ws
from shelfwise.functions.windows import global_position
from shelfwise.operators.customers import add_phones, delete_owned, set_default
from shelfwise.sources.tables import Store

PROFILE = ("first_name", "last_name", "email")
ACTIONS = ("profile", "add_phone", "default_address", "default_card", "delete_address", "delete_card")


def _change_profiles(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers after their profile edits, and the refused edits (``seq, reason``)."""
    customers = store.customers
    edits = requests.select("seq", "customer_id", *[trim_ws(c).alias(c) for c in PROFILE])
    blank = reduce(lambda a, b: a | b, [is_blank(c) for c in PROFILE])
    whole = edits.where(~blank)
    verdict = hold_in_order(
        whole.select("seq", F.col("customer_id").alias("owner"), shop_key("email").alias("key")),
        customers.where(F.col("email").isNotNull()).select(
            F.col("customer_id").alias("owner"), shop_key("email").alias("key"))).checkpoint()
    last = whole.join(verdict.where("accepted"), "seq").groupBy("customer_id").agg(
        F.max_by(F.struct(*PROFILE), "seq").alias("_new"))
    changed = customers.join(last, "customer_id", "left").select(
        *[F.coalesce(f"_new.{c}", c).alias(c) if c in PROFILE else F.col(c) for c in customers.columns])
    refused = edits.where(blank).select("seq", F.lit("missing_field").alias("reason")).unionByName(
        verdict.where("not accepted").select("seq", F.lit("email_taken").alias("reason")))
    return changed, refused


def _change_owned(store: Store, kind: str, requests: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """A customer's addresses or cards after the requests about them, and the refused deletions.

    A deleted row can't be a default, whichever request came first, so all
    defaults are set before all deletions.
    """
    table = {"address": "customer_addresses", "card": "payment_methods"}[kind]

    def asked(action: str) -> DataFrame:
        return requests.where(F.col("action") == f"{action}_{kind}").select("seq", "customer_id", F.col(id_col).alias("id"))

    marked = set_default(store, kind, asked("default"))[table]
    deletion = delete_owned(store.replace(**{table: marked}), kind, asked("delete"))
    outcome = deletion["outcome"]
    # Only the first deletion of a row finds it.
    first = outcome.where("outcome = 'deleted'").groupBy("id").agg(F.min("seq").alias("_first"))
    refused = outcome.join(first, "id", "left").select(
        "seq", F.coalesce("reason", F.when(F.col("seq") > F.col("_first"), "already_deleted")).alias("reason")).where(
        F.col("reason").isNotNull())
    return deletion[table], refused


def _owned_summary(rows: DataFrame, id_col: str, count: str, defaults: str) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias(count),
        F.array_sort(F.collect_list(F.when(F.col("is_default"), F.col(id_col)))).alias(defaults))


def apply_account_requests(store: Store, requests: DataFrame) -> dict[str, DataFrame]:
    """Apply ``account_requests`` one by one, by time and then id.

    A profile edit needs all three fields and an email that no other
    customer has at that moment. A default unmarks the customer's other
    addresses or cards even if the chosen one isn't theirs. Deletions need a
    row of the customer's own that no order uses. Requests of unknown
    customers are refused.

    Returns the changed tables, ``customer_phones`` (the added ones),
    ``refused`` requests with reasons, and ``summary``: one row per customer.
    """
    known = store.customers.select("customer_id", F.lit(True).alias("_known"))
    judged = global_position(requests, [F.col("requested_at"), F.col("request_id")], "seq").join(
        known, "customer_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "unknown_customer")
        .when(~F.col("action").isin(*ACTIONS), "unknown_action")).drop("_known").checkpoint()
    valid = judged.where(F.col("reason").isNull()).drop("reason")
    customers, bad_profiles = _change_profiles(store, valid.where("action = 'profile'"))
    addresses, bad_addresses = _change_owned(store, "address", valid, "address_id")
    cards, bad_cards = _change_owned(store, "card", valid, "payment_id")
    phones = add_phones(store, valid.where("action = 'add_phone'").select(
        "seq", "customer_id", "phone_number", "phone_type"))
    added = phones["added"]
    numbers = added.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("phone_id", "phone_number"))).alias("_phones"))
    reasons = reduce(DataFrame.unionByName, [bad_profiles, bad_addresses, bad_cards, phones["rejected"],
                                             judged.where(F.col("reason").isNotNull()).select("seq", "reason")])
    no_ids = F.array().cast("array<bigint>")
    summary = (customers.join(_owned_summary(addresses, "address_id", "addresses", "default_addresses"), "customer_id", "left")
               .join(_owned_summary(cards, "payment_id", "cards", "default_cards"), "customer_id", "left")
               .join(numbers, "customer_id", "left")
               .select("customer_id", *PROFILE, F.coalesce("default_addresses", no_ids).alias("default_addresses"),
                       F.coalesce("default_cards", no_ids).alias("default_cards"),
                       F.coalesce("addresses", F.lit(0)).alias("addresses"), F.coalesce("cards", F.lit(0)).alias("cards"),
                       F.coalesce(F.col("_phones.phone_number"), F.array().cast("array<string>")).alias("phones")))
    return {"summary": summary, "customers": customers, "customer_addresses": addresses, "payment_methods": cards,
            "customer_phones": added,
            "refused": reasons.join(judged.select("seq", "request_id", "customer_id", "action"), "seq").select(
                "request_id", "customer_id", "action", "reason")}
