"""Customers over several runs: latest known data, distinct clients of any range, balances by group, card changes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.instants import utc_parts
from ledgerflow.functions.text import folded_name
from ledgerflow.operators.card_log import one_row_per_card, store_all_runs, stored_changes
from ledgerflow.operators.clusters import with_clusters
from ledgerflow.operators.skew import skew_safe_inner_join
from ledgerflow.operators.snapshots import EXTRACTS
from ledgerflow.operators.wide import PART_COLUMNS
from ledgerflow.plans.bank import (HISTORY, HISTORY_SCHEMA, all_runs_wide, batch_completeness, build_history, run_wide,
                                   staged_all_runs, with_run)
from ledgerflow.session import use_utc
from ledgerflow.sources.lake import Lake

AS_OF_HISTORY = "wide_as_of"
SKETCHES = "client_sketches"
# Logarithm of the sketches' size: a standard error of 0.4 %.
SKETCH_SIZE = 16
GROUPS = ["province", "gender", "account"]
NO_VALUE = "unknown"


def _lake(spark: SparkSession, lake: Lake | str | None) -> Lake:
    return lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)


def latest_known(cards: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Card rows with each customer's latest row of the other extracts, stamped at or before the card row.

    ``others`` maps a name to rows with ``guid``, ``ts_created`` and values, which
    are added with that row's instant as ``<name>_ts``.  Of different rows of one
    instant the first by its values counts.  The instants of a customer are put in
    order with one row each, however many cards or repeats there are, and the last
    known values are carried forward, so no pair of different instants is ever joined.
    """
    values = {name: [c for c in rows.columns if c not in ("guid", "ts_created")] for name, rows in others.items()}
    kinds = {name: F.struct(*(F.col(c) for c in columns)) for name, columns in values.items()}
    moments = cards.select("guid", "ts_created").distinct()
    for name, rows in others.items():
        moments = moments.unionByName(rows.select("guid", "ts_created", kinds[name].alias(name)), allowMissingColumns=True)
    firsts = moments.where("guid is not null").groupBy("guid", "ts_created").agg(*(F.min(name).alias(name) for name in others))
    so_far = Window.partitionBy("guid").orderBy("ts_created").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stamped = {name: F.when(F.col(name).isNotNull(), F.struct(F.col("ts_created").alias("at"), F.col(name).alias("row"))) for name in others}
    known = firsts.select("guid", "ts_created", *(F.last(column, ignorenulls=True).over(so_far).alias(name) for name, column in stamped.items()))
    complete = known.where(reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in others)))
    joined = skew_safe_inner_join([cards, complete], ["guid", "ts_created"], sketch_frames=[cards], sketch_keys=["guid"])
    return joined.select(*cards.columns, *(F.col(f"{name}.row.{c}") for name, columns in values.items() for c in columns),
                         *(F.col(f"{name}.at").alias(f"{name}_ts") for name in others))


def wide_as_of(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Wide rows of every run from the latest known person, address and account data, so a late extract empties no run.

    They are stored by UTC hour, replacing those of an earlier call.
    """
    use_utc(spark)
    staged = {name: staged_all_runs(spark, base_dir, name) for name in EXTRACTS}
    rows = latest_known(staged.pop("card"), {name: staged[name] for name in ("person", "address", "account")})
    stored = _lake(spark, lake).replace(rows.withColumns(utc_parts("ts_created")), AS_OF_HISTORY, PART_COLUMNS)
    columns = [c for c in rows.columns if c not in ("ts_created", "person_ts", "address_ts", "account_ts")]
    return stored.select(*columns, "ts_created", "person_ts", "address_ts", "account_ts", *PART_COLUMNS)


def store_client_sketches(lake: Lake, wide: DataFrame) -> None:
    """Summarise the clients of each run among the wide rows, replacing these runs' summaries only."""
    sketches = wide.groupBy("ts_created").agg(F.hll_sketch_agg("guid", F.lit(SKETCH_SIZE)).alias("clients"))
    lake.replace_partitions(with_run(sketches), SKETCHES, ["run"])


def clients_by_range(lake: Lake) -> DataFrame:
    """Estimated distinct clients from every run to every later one, from the stored summaries alone."""
    sketches = lake.read(SKETCHES).select(F.col("ts_created").alias("to_instant"), "clients")  # one row per run
    starts = sketches.select(F.col("to_instant").alias("from_instant"))
    growing = Window.partitionBy("from_instant").orderBy("to_instant").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = sketches.join(F.broadcast(starts), F.col("from_instant") <= F.col("to_instant"))
    return ranges.select("from_instant", "to_instant", F.count(F.lit(1)).over(growing).alias("runs"),
                         F.hll_sketch_estimate(F.hll_union_agg("clients").over(growing)).cast("double").alias("approx_clients"))


def distinct_clients_by_range(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """How many different clients had wide rows in any range of runs, within 2 %."""
    use_utc(spark)
    lk = _lake(spark, lake)
    if not lk.exists(HISTORY):
        build_history(spark, base_dir, lk)
    store_client_sketches(lk, lk.read(HISTORY, HISTORY_SCHEMA))
    return clients_by_range(lk)


def subtotals(group: str) -> Column:
    """The group itself and its subtotals, in which some of its values are NULL."""
    return F.array(*(F.struct(*(F.when(F.lit(kept), F.col(f"{group}.{c}")).alias(c) for c, kept in zip(GROUPS, some)))
                     for some in product([True, False], repeat=len(GROUPS))))


def members_by_group(rows: DataFrame, member: str) -> DataFrame:
    """``run_instant, group, members, amount``: each run's distinct members by group, with every subtotal.

    A member counts with its greatest amount in the group.  One that belongs to a single
    group is the same in all subtotals, so these are counted first and their counts added
    up; only members of several groups are followed into each subtotal.
    """
    held = rows.groupBy("run_instant", member, F.struct(*GROUPS).alias("own")).agg(F.max("amount").alias("amount"))
    several = F.count(F.lit(1)).over(Window.partitionBy("run_instant", member)) > 1
    marked = held.select("run_instant", "own", "amount", F.when(several, F.struct(member)).alias("member"))
    counted = (marked.select("run_instant", "member", "amount", F.explode(F.when(F.col("member").isNull(), F.array("own")).otherwise(subtotals("own"))).alias("own"))
               .groupBy("run_instant", "member", "own").agg(F.count(F.lit(1)).alias("members"), F.sum("amount").alias("total"), F.max("amount").alias("greatest")))
    single = F.col("member").isNull()
    return (counted.select("run_instant", F.explode(F.when(single, subtotals("own")).otherwise(F.array("own"))).alias("group"),
                           F.when(single, F.col("members")).otherwise(1).alias("members"), F.when(single, F.col("total")).otherwise(F.col("greatest")).alias("amount"))
            .groupBy("run_instant", "group").agg(F.sum("members").alias("members"), F.sum("amount").cast("decimal(24,2)").alias("amount")))


def client_balance_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients, cards and balances of each run by province, gender and foreign account, with every subtotal.

    Spelling variants are one value.  Columns that a subtotal leaves out are NULL.  A
    card counts once in each group, with its greatest amount there.
    """
    use_utc(spark)
    wide = all_runs_wide(spark, base_dir).select(
        F.col("ts_created").alias("run_instant"), "guid", "card_id", "amount",
        *(F.coalesce(folded_name(c), F.lit(NO_VALUE)).alias(c) for c in GROUPS))
    cards = members_by_group(wide, "card_id").withColumnsRenamed({"members": "cards", "amount": "balance"})
    clients = members_by_group(wide, "guid").select("run_instant", "group", F.col("members").alias("clients"))
    return clients.join(cards, ["run_instant", "group"]).select("run_instant", "group.*", "clients", "cards", "balance")


def card_change_log(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Changes of the card extract from each scheduled run (even UTC hours) to the next, as stored."""
    use_utc(spark)
    lk = _lake(spark, lake)
    cards = staged_all_runs(spark, base_dir, "card").withColumnRenamed("ts_created", "run_instant")
    store_all_runs(lk, one_row_per_card(cards.where(F.unix_micros("run_instant") % 7_200_000_000 == 0), "run_instant"))
    return stored_changes(lk)


def client_clusters(spark: SparkSession, base_dir: str, run: str | datetime | None = None, k: int = 5,
                    lake: Lake | str | None = None) -> DataFrame:
    """Clients of a run, by default the latest with wide rows, in ``k`` groups of similar balance and age.

    A client's balance is the sum of its distinct cards.  Clients without a known
    balance or age are left out.
    """
    use_utc(spark)
    if run is None:
        latest = batch_completeness(spark, base_dir).where("wide_rows > 0").agg(F.max(F.unix_micros("run_instant"))).first()[0]
        run = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=latest or 0)
    cards = run_wide(spark, base_dir, run).groupBy("guid", "card_id").agg(F.max("amount").alias("amount"), F.max("age").alias("age"))
    clients = cards.groupBy("guid").agg(F.sum("amount").cast("decimal(24,2)").alias("balance"), F.max("age").cast("int").alias("age"))
    lk = _lake(spark, lake)
    return with_clusters(lk.replace(clients.dropna(), "clients"), ["balance", "age"], k, lk)
