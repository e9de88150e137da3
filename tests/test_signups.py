"""Registration as a whole against admitting one sign-up at a time."""

import datetime as dt
import re
import unicodedata

import pytest

from shelfwise.plans import suites
from shelfwise.session import output_root
from tests.serial_models import WS, table


def _fold(text):
    letters = unicodedata.normalize("NFKD", text)
    return "".join(c for c in letters if not unicodedata.combining(c)).casefold()


def one_by_one(path):
    phones, addresses = {}, {}
    for r in sorted(table(path, "account_requests"), key=lambda r: (r["requested_at"], r["request_id"])):
        if r["action"] == "add_phone":
            phones.setdefault(r["customer_id"], r["phone_number"])
    for a in sorted(table(path, "customer_addresses"), key=lambda a: a["address_id"]):
        addresses.setdefault(a["customer_id"], a)
    names, emails, out = set(), set(), {}
    for c in sorted(table(path, "customers"), key=lambda c: (c["created_at"], c["customer_id"])):
        own = [(c[f] or "").strip(WS) for f in ("username", "first_name", "last_name", "email")]
        name, email = _fold(own[0]), _fold(own[3])
        if c["created_at"] >= dt.datetime(2025, 1, 1):
            reason = "missing_field" if not all(own) else None
            reason = reason or (None if re.fullmatch(r"[^@\s]+@[^@\s.]+(\.[^@\s.]+)+", own[3]) else "bad_email")
            reason = reason or ("taken" if name in names or email in emails else None)
            if reason:
                out[c["customer_id"]] = ("rejected", reason, None, None)
                continue
            phone = re.sub("[^0-9+]", "", phones.get(c["customer_id"]) or "")
            phone = (phone if phone.startswith("+") else "+" + phone) if re.search("[0-9]", phone) else None
            a = addresses.get(c["customer_id"])
            out[c["customer_id"]] = ("accepted", None, phone, bool(a and (a["address_line1"] or "").strip(WS) and (a["city"] or "").strip(WS)))
        names.add(name)
        emails.add(email)
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_signups_equal_one_by_one(spark, request, which):
    path = request.getfixturevalue(which)
    got = {r.signup_id: tuple(r)[1:] for r in suites.signup_processing(spark, path).collect()}
    assert got == one_by_one(path)
    root = f"{output_root(spark)}/signups/as_of=2025-12-27"
    customers = spark.read.parquet(f"{root}/customers.parquet")
    assert customers.count() == customers.select("customer_id").distinct().count()
    new = [r for r in got.values() if r[0] == "accepted"]
    assert spark.read.parquet(f"{root}/customer_phones.parquet").count() == sum(r[2] is not None for r in new)
    assert spark.read.parquet(f"{root}/customer_addresses.parquet").where("is_default").count() == sum(r[3] for r in new)
