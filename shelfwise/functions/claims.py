"""First-come claims on unique keys, decided in parallel rounds.

Requests, ordered by ``seq``, each want one or more unique keys (a user
name and an email, say). Serially, a request is accepted when none of its
keys is held by an earlier accepted request, and a rejected request blocks
nothing. In rounds:

* an open request is accepted when no earlier request that is still alive
  (accepted or open) wants any of its keys;
* it is rejected when an earlier accepted request holds one of them.

The earliest open request always meets one rule, so the rounds end with the
serial outcome. Each round is a grouped minimum per key and a join, so a
key wanted by many requests costs one group, never a pairwise comparison.
Requests whose keys nobody else wants are accepted before the rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.windows import running_aggregate
from shelfwise.session import checkpoint_root


def claim_in_order(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``seq, accepted`` for requests ``seq, *keys`` (NULL keys claim nothing)."""
    checkpoint_root(requests.sparkSession)
    everyone = requests.select("seq", *keys).checkpoint()
    rivals = reduce(DataFrame.unionByName, [everyone.join(
        everyone.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), key).select(
        "seq") for key in keys]).distinct()
    reqs = everyone.join(rivals, "seq", "left_semi").checkpoint()
    state = reqs.select("seq").distinct().withColumn("state", F.lit("open")).checkpoint()
    while state.where(F.col("state") == "open").limit(1).count() > 0:
        live = reqs.join(state.where(F.col("state") != "rejected"), "seq")
        verdict = state.select("seq")
        blocked_hi, blocked_lo = F.lit(False), F.lit(False)
        for i, key in enumerate(keys):
            firsts = live.where(F.col(key).isNotNull()).groupBy(key).agg(
                F.min("seq").alias(f"_live{i}"),
                F.min(F.when(F.col("state") == "accepted", F.col("seq"))).alias(f"_acc{i}"))
            verdict = verdict.join(
                reqs.select("seq", key).join(firsts, key).select("seq", f"_live{i}", f"_acc{i}"), "seq", "left")
            blocked_hi = blocked_hi | F.coalesce(F.col(f"_live{i}") < F.col("seq"), F.lit(False))
            blocked_lo = blocked_lo | F.coalesce(F.col(f"_acc{i}") < F.col("seq"), F.lit(False))
        verdict = verdict.select("seq", blocked_hi.alias("_hi"), blocked_lo.alias("_lo"))
        state = state.join(verdict, "seq", "left").select(
            "seq", F.when((F.col("state") == "open") & ~F.col("_hi"), "accepted")
            .when((F.col("state") == "open") & F.col("_lo"), "rejected")
            .otherwise(F.col("state")).alias("state")).checkpoint()
    return everyone.select("seq").distinct().join(state, "seq", "left").select(
        "seq", F.coalesce(F.col("state") == "accepted", F.lit(True)).alias("accepted"))


def hold_in_order(requests: DataFrame, held: DataFrame, block: int = 4096) -> DataFrame:
    """``seq, accepted`` for requests of owners to swap the key they hold for another.

    ``requests`` (``seq`` from 1, ``owner, key``) apply in ``seq`` order to
    ``held`` (``owner, key``). One is refused if another owner holds its key
    at that moment; an accepted one frees the owner's earlier key.

    Keys that only one owner holds or wants need no decision. The others are
    decided in rounds: a key is surely held from an accepted request until
    its owner's next request that may succeed, and possibly held from any
    open request until the next that did. A request fails if another owner
    surely holds its key, and succeeds if none possibly does. The earliest
    open request always meets one rule. Holders are counted by running sums
    over blocks of ``seq``, so a key that many want is spread over tasks.
    """
    checkpoint_root(requests.sparkSession)
    wanted = requests.groupBy("key").agg(F.min("seq").alias("wish"))
    claims = requests.join(wanted, "key").select("seq", "owner", "wish").unionByName(
        held.join(wanted, "key").select(F.lit(0).cast("int").alias("seq"), "owner", "wish")).checkpoint()
    shared = claims.groupBy("wish").agg((F.min("owner") != F.max("owner")).alias("_shared")).where("_shared")
    involved = claims.join(shared, "wish", "left_semi").select("owner").distinct()
    state = claims.join(involved, "owner", "left_semi").join(shared, "wish", "left").select(
        "seq", "owner", F.when(F.col("_shared"), F.col("wish")).alias("wish"),
        F.when((F.col("seq") == 0) | F.col("_shared").isNull(), True).alias("accepted")).checkpoint()
    while not state.where(F.col("accepted").isNull()).isEmpty():
        state = state.join(_decided(state, block), "seq", "left").select(
            "seq", "owner", "wish", F.coalesce("accepted", "_verdict").alias("accepted")).checkpoint()
    return requests.select("seq").join(state.where("seq > 0").select("seq", "accepted"), "seq", "left").select(
        "seq", F.coalesce("accepted", F.lit(True)).alias("accepted"))


def _decided(state: DataFrame, block: int) -> DataFrame:
    """``seq, _verdict`` (NULL: still open) of the open requests in ``state``."""
    alive = F.coalesce("accepted", F.lit(True))
    sure = F.coalesce("accepted", F.lit(False)).cast("int")
    # An owner's next request is the nearest one in descending order of seq.
    back = state.withColumn("_back", -F.col("seq")).withColumn("_block", F.floor(F.col("_back") / block)).withColumn(
        "_done", F.when(F.col("accepted"), F.col("_back"))).withColumn("_alive", F.when(alive, F.col("_back")))
    spans = running_aggregate(back, ["owner"], "_block", ["_back"], ["_done", "_alive"], ["_done_next", "_alive_next"],
                              how="max", include_current=False).where(F.col("wish").isNotNull())

    def step(at, turn, maybe, surely):
        return F.struct(at.alias("at"), F.lit(turn).alias("turn"), maybe.cast("int").alias("maybe"),
                        surely.cast("int").alias("surely"))

    none = F.lit(0)
    steps = spans.select("wish", "owner", F.inline(F.array(
        step(F.when(F.col("accepted").isNull(), F.col("seq")), 0, none, none),
        step(F.col("seq"), 1, alive.cast("int"), sure),
        step(-F.col("_done_next"), 1, -alive.cast("int"), none),
        step(-F.col("_alive_next"), 1, none, -sure)))).where(F.col("at").isNotNull()).withColumn(
        "_block", F.floor(F.col("at") / block))
    counted = running_aggregate(steps, ["wish"], "_block", ["at", "turn"], ["maybe", "surely"], ["_maybe", "_surely"])
    counted = running_aggregate(counted, ["wish", "owner"], "_block", ["at", "turn"], ["maybe", "surely"],
                                ["_own_maybe", "_own_surely"])
    return counted.where("turn = 0").select(
        F.col("at").alias("seq"), F.when(F.col("_surely") > F.col("_own_surely"), False)
        .when(F.col("_maybe") == F.col("_own_maybe"), True).alias("_verdict"))
