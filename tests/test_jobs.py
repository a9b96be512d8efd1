"""Jobs end to end: reruns, backfill against streaming refresh, landing restarts, audits."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from ledgerflow.functions.instants import instant_micros
from ledgerflow.operators.marts import MART_COLUMNS, band_shares
from ledgerflow.operators.wide import STORED_PARTS
from ledgerflow.operators.quality import audit_tables
from ledgerflow.plans import bank, numbers, people
from ledgerflow.sources.lake import Lake
from ledgerflow.streaming.account_landing import ACCOUNT_HISTORY, land_account_stream
from ledgerflow.streaming.mart_refresh import refresh_marts_stream

T1 = "2026-03-02T06:00:00+00:00"
T2 = "2026-03-02T16:00:00+00:00"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scheduled_run_reruns_change_nothing(spark, sf001, scratch):
    db = "ledgerflow_rerun_" + os.path.basename(scratch).replace("-", "_")
    lake = Lake(spark, scratch, database=db)
    mart1, pub1 = bank.run_schedule(spark, sf001, T1, lake)
    first = (_rows(mart1), _rows(pub1), _rows(lake.read(bank.HISTORY)))
    bank.run_schedule(spark, sf001, T2, lake)
    after_t2 = _rows(lake.read(bank.HISTORY))
    mart1b, pub1b = bank.run_schedule(spark, sf001, T1, lake)
    assert (_rows(mart1b), _rows(pub1b)) == first[:2]
    assert _rows(lake.read(bank.HISTORY)) == after_t2
    hours = {r["hour"] for r in lake.read(bank.MART).select("hour").distinct().collect()}
    assert hours == {6, 16}
    tables = {t.name for t in spark.catalog.listTables(db)}
    assert tables == {"datamart_20260302_utc06", "datamart_20260302_utc16"}  # the catalog lower-cases names


def test_backfill_equals_incremental_refresh_with_pieces(spark, sf001, scratch):
    whole = bank.with_run(bank.all_runs_wide(spark, sf001))
    expected = _rows(band_shares(whole).select(*MART_COLUMNS))
    backfill = Lake(spark, os.path.join(scratch, "backfill"))
    assert _rows(bank.mart_backfill(spark, sf001, lake=backfill)) == expected

    stream = Lake(spark, os.path.join(scratch, "stream"))
    is_early = F.col("hour").between(6, 13) & (F.col("day") == 2)
    early, late = whole.where(is_early), whole.where(~is_early)
    stream.append(early, bank.HISTORY, STORED_PARTS)
    refresh_marts_stream(spark, stream)
    # the remaining runs arrive in two pieces each, with a restart in between
    stream.append(late.where(F.col("card_id") % 2 == 0), bank.HISTORY, STORED_PARTS)
    refresh_marts_stream(spark, stream)
    stream.append(late.where(F.col("card_id") % 2 == 1), bank.HISTORY, STORED_PARTS)
    refresh_marts_stream(spark, stream)
    refresh_marts_stream(spark, stream)  # nothing new: nothing changes
    assert _rows(stream.read(bank.MART).select(*MART_COLUMNS)) == expected


def _land(spark, rows, schema, scratch, landing, name):
    """Write rows as one Parquet file and copy it into the flat landing folder."""
    out = os.path.join(scratch, "out_" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
    os.makedirs(landing, exist_ok=True)
    part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
    shutil.copy(os.path.join(out, part), os.path.join(landing, name + ".parquet"))


def test_account_landing_restarts_without_loss_or_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    schema = "guid string, account string, file_name string, ts_created string"
    # landed lines made up for the test
    batch1 = [("g1", "Domestic only", "acc_06.csv", "2026-03-02T06:00:00+00:00"),
              ("g1", "Domestic only", "acc_06.csv", "2026-03-02T06:00:00+00:00"),
              ("guid", "account", "acc_06.csv", "2026-03-02T06:00:00+00:00"),
              ("g2", "x", "acc_06.csv.bak", "2026-03-02T06:00:00+00:00"),
              ("g3", None, "acc_06.csv", "not a stamp")]
    batch2 = [("g4", "Has Account in foreign bank ", "acc_08.csv", "2026-03-02T11:00:00+03:00")]
    _land(spark, batch1, schema, scratch, landing, "f1")
    lake = Lake(spark, os.path.join(scratch, "lake"))
    struct = spark.createDataFrame([], schema).schema
    first = _rows(land_account_stream(spark, landing, struct, lake, "*.parquet"))
    assert [r[0] for r in first] == ["g1", "g1", "g3"]
    land_account_stream(spark, landing, struct, lake, "*.parquet")
    assert _rows(spark.read.parquet(lake.path(ACCOUNT_HISTORY)).select("guid")) == [("g1",), ("g1",), ("g3",)]
    _land(spark, batch2, schema, scratch, landing, "f2")
    final = land_account_stream(spark, landing, struct, lake, "*.parquet")
    got = {r["guid"]: r for r in final.collect()}
    assert sorted(r["guid"] for r in final.collect()) == ["g1", "g1", "g3", "g4"]
    assert got["g4"]["ts_created"].hour == 8 and got["g3"]["ts_created"] is None
    assert got["g4"]["account"] == "Has Account in foreign bank "


def test_table_audit_filled_empty_missing(spark, scratch):
    db = "ledgerflow_audit_" + os.path.basename(scratch).replace("-", "_")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}'")
    spark.createDataFrame([(1,), (1,)], "x int").write.saveAsTable(f"{db}.filled")
    spark.createDataFrame([], "x int").write.saveAsTable(f"{db}.empty")
    got = _rows(audit_tables(spark, ["filled", "empty", "missing", "filled"], db))
    assert got == [("empty", True, 0), ("filled", True, 2), ("missing", False, None)]


def test_quarantines(spark, odd, scratch):
    lake = Lake(spark, scratch)
    typed = people.people_typed_load(spark, odd, lake=lake)
    bad = lake.read("people_quarantine")
    raw = spark.read.parquet(os.path.join(odd, "people.parquet"))
    assert bad.where(F.col("age").rlike(r"\A[0-9]+\z") | F.col("age").isNull()).count() == 0
    assert bad.count() == raw.where(F.col("age").isNotNull() & ~F.col("age").rlike(r"\A[0-9]+\z")).count() > 0
    assert typed.count() == raw.count()
    check = people.phone_format_check(spark, odd, lake=lake).first()
    assert lake.read("phone_quarantine").count() == check["invalid"]
    assert check["all_valid"] == (check["invalid"] == 0)


def test_customer_segment_writes_both_tables(spark, sf001, scratch):
    lake = Lake(spark, scratch)
    seg = bank.customer_segment(spark, sf001, run=T2, lake=lake)
    assert lake.exists("customer_wide") and lake.exists("customer_segment")
    assert seg.count() == lake.read("customer_segment").count()
    wide = lake.read("customer_wide")
    assert wide.count() >= seg.count()


def test_account_csv_folder_landing(spark, scratch):
    from ledgerflow.plans.bank import land_account_csv_dir
    landing = os.path.join(scratch, "csv_landing")
    os.makedirs(landing)
    # CSV lines made up for the test
    with open(os.path.join(landing, "accounts_06.csv"), "w", encoding="utf-8") as f:
        f.write("guid,account\ng1,Domestic only\ng2,Has Account in foreign bank \nguid,account\ng3,\n")
    with open(os.path.join(landing, "accounts_06.csv.bak"), "w", encoding="utf-8") as f:
        f.write("guid,account\ng9,stale\n")
    lake = Lake(spark, os.path.join(scratch, "lake"))
    got = _rows(land_account_csv_dir(spark, landing, T1, lake))
    assert [(r[0], r[1]) for r in got] == [("g1", "Domestic only"), ("g2", "Has Account in foreign bank "),
                                           ("g3", None)]
    assert {r[2].hour for r in got} == {6}


def test_history_layout_is_one_folder_per_run_hour(spark, sf001, scratch):
    lake = Lake(spark, scratch)
    bank.wide_history(spark, sf001, run=T1, lake=lake)
    bank.wide_history(spark, sf001, run=T2, lake=lake)
    hours = []
    files = 0
    for root, _dirs, names in os.walk(lake.path(bank.HISTORY)):
        parquet = [n for n in names if n.endswith(".parquet")]
        if parquet:
            hours.append(os.path.relpath(root, lake.path(bank.HISTORY)))
            files += len(parquet)
    assert sorted(hours) == [f"year=2026/month=3/day=2/hour={hour}/run={instant_micros(run)}"
                             for hour, run in ((16, T2), (6, T1))]
    assert 2 <= files <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rerun_that_now_finds_no_rows_clears_the_run(spark, sf001, scratch):
    lake = Lake(spark, scratch)
    bank.run_schedule(spark, sf001, T1, lake)
    bank.run_schedule(spark, sf001, T2, lake)
    staged = bank.land_run(spark, sf001, T1, lake)
    staged["account"] = staged["account"].where("false")  # the run's account lines are gone
    history = bank.extend_history(lake, staged, T1)
    mart = bank.store_mart(lake, history, T1)
    assert history.count() == 0 and mart.count() == 0
    hours = {r["hour"] for r in lake.read(bank.HISTORY).select("hour").distinct().collect()}
    assert hours == {16}
    assert {r["hour"] for r in lake.read(bank.MART).select("hour").distinct().collect()} == {16}


def test_command_line_runs_a_job(spark, sf001, scratch):
    from ledgerflow.__main__ import main
    out = os.path.join(scratch, "out")
    main(["bank.balance_mart", sf001, "--param", f"run={T2}", "--lake", os.path.join(scratch, "lake"),
          "--output", out])
    got = spark.read.parquet(out)
    assert got.columns == ["year", "month", "day", "hour", "category", "weight", "mans_weight"]
    assert {r["hour"] for r in got.collect()} == {16}


def test_command_line_reads_numbers(spark, odd, scratch):
    from ledgerflow.__main__ import main
    out = os.path.join(scratch, "kth")
    main(["numbers.kth_from_end", odd, "--param", "k=1", "--output", out])
    last = numbers.sequence_parse(spark, odd).orderBy(F.desc("pos")).first()
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [tuple(last)]


def test_default_lake_lives_under_the_shared_checkpoint_folder(spark):
    shared = spark.conf.get("spark.checkpoint.dir")
    a, b = Lake.for_session(spark), Lake.for_session(spark)
    assert a.root.startswith(shared.rstrip("/") + "/ledgerflow/") and a.root != b.root


def test_table_audit_writes_one_count_line_per_existing_table(spark, sf001, scratch):
    lake = Lake(spark, scratch, database="ledgerflow_audit_job_" + os.path.basename(scratch).replace("-", "_"))
    report = {r["table_name"]: r for r in bank.table_audit(spark, sf001, lake=lake).collect()}
    assert report["missing_table"]["table_exists"] is False and report["missing_table"]["row_count"] is None
    lines = spark.read.text(lake.path("audit_counts")).collect()
    got = {r["table_name"]: int(r["value"]) for r in lines}
    assert got == {name: r["row_count"] for name, r in report.items() if r["table_exists"]}
    assert got["person"] == spark.read.parquet(os.path.join(sf001, "person.parquet")).count()


def test_empty_run_publishes_an_empty_table(spark, sf001, scratch):
    db = "ledgerflow_empty_" + os.path.basename(scratch).replace("-", "_")
    lake = Lake(spark, scratch, database=db)
    mart, published = bank.run_schedule(spark, sf001, "2026-03-03T00:00:00+00:00", lake)  # no account lines
    assert mart.count() == 0 and published.count() == 0
    assert spark.catalog.tableExists(f"{db}.datamart_20260303_UTC00")
    assert published.columns == ["table_name", "category", "weight", "mans_weight"]
