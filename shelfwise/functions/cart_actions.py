"""Cart actions as functions of a line's quantity that can be combined.

A cart line is either missing or holds at least one copy. Adding, updating
and removing each turn one such state into the next, and several of them in
a row again have a simple form:

* ``q``, ``made_by``, ``made_at``: the line that results where there was
  none, and the action that made it (``q`` is NULL if there is still none);
* ``settled``: what was there before no longer matters, the result is ``q``;
* ``more``, ``low``, ``high``: otherwise a line of y copies becomes
  y + ``more``, but at least ``low`` and at most ``high``.

So a long history is cut into pieces, each piece is combined by itself, and
only the pieces' few numbers have to be put in order afterwards.

Two cases have no such form: taking away two or more copies at once, which
is refused if it would empty the line, and lines that start with no copies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_LIMIT = 1 << 40
ACTION = "struct<event_ts: timestamp_ntz, event_id: bigint, action: string, quantity: bigint>"
COMBINED = ("struct<q: bigint, made_by: bigint, made_at: timestamp_ntz, settled: boolean, more: bigint, low: bigint,"
            " high: bigint>")
REFUSED = "array<struct<event_id: bigint, action: string, reason: string>>"


def has_simple_form(action: Column, quantity: Column) -> Column:
    return (action != "add") | (quantity >= -1)


def may_be_refused(action: Column, quantity: Column, stock: Column) -> Column:
    """Whether the state of the line decides if an action is refused."""
    return F.when(action == "add", quantity <= 0).otherwise((action == "update") & (stock <= 0))


def _capped(copies: Column, stock: Column) -> Column:
    return F.least(F.greatest(copies, F.lit(1)), stock)


def combined(actions: Column, stock: Column) -> Column:
    """All ``actions`` (an array of ACTION in order) on a book with ``stock`` copies as one COMBINED function."""
    stock = stock.cast("bigint")
    nothing = F.struct(F.lit(None), F.lit(None), F.lit(None), F.lit(False), F.lit(0), F.lit(1), F.lit(NO_LIMIT))

    def then(f: Column, a: Column) -> Column:
        x, add, remove = a["quantity"], a["action"] == "add", a["action"] == "remove"
        takes = ~remove & (stock >= 1)
        makes = add & f["q"].isNull() & (x >= 1)

        def moved(copies: Column) -> Column:
            return F.when(takes, _capped(F.when(add, copies + x).otherwise(x), stock)).otherwise(copies)

        q = F.when(makes, x).when(~remove & f["q"].isNotNull(), moved(f["q"]))
        return F.struct(
            q, F.when(makes, a["event_id"]).when(~remove, f["made_by"]), F.when(makes, a["event_ts"]).when(~remove, f["made_at"]),
            f["settled"] | remove, F.when(takes & add, f["more"] + x).otherwise(f["more"]), moved(f["low"]),
            moved(f["high"])).cast(COMBINED)

    return F.aggregate(actions, nothing.cast(COMBINED), then)


def outcome(before: Column, f: Column) -> Column:
    """The quantity after the combined actions ``f`` on a line that held ``before`` copies (NULL: no line)."""
    return F.when(stays(before, f), F.least(F.greatest(before + f["more"], f["low"]), f["high"])).otherwise(f["q"])


def stays(before: Column, f: Column) -> Column:
    """Whether a line that was there before is still the same one."""
    return before.isNotNull() & ~f["settled"]


def refused(actions: Column, stock: Column, before: Column) -> Column:
    """Which of ``actions`` are refused on a line that held ``before`` copies: REFUSED, with reasons."""
    stock = stock.cast("bigint")

    def then(s: Column, a: Column) -> Column:
        x, add, q = a["quantity"], a["action"] == "add", s["q"]
        new = F.when(add, F.when(q.isNull(), x).otherwise(F.least(q + x, stock))).when(
            (a["action"] == "update") & q.isNotNull(), F.least(x, stock))
        no = F.coalesce(new <= 0, F.lit(False))
        why = F.struct(a["event_id"], a["action"], F.when(add, "bad_quantity").otherwise("insufficient_stock"))
        return F.struct(
            F.when(a["action"] != "remove", F.when(no, q).otherwise(F.coalesce(new, q))),
            F.when(no, F.concat(s["refused"], F.array(why).cast(REFUSED))).otherwise(s["refused"])).cast(
                f"struct<q: bigint, refused: {REFUSED}>")

    start = F.struct(before, F.array()).cast(f"struct<q: bigint, refused: {REFUSED}>")
    return F.aggregate(actions, start, then, lambda s: s["refused"])
