"""Physical plans: pushdown, partition pruning, join strategies and no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerflow.operators.marts import band_shares
from ledgerflow.plans import bank, hr, music, numbers, people, text
from ledgerflow.sources.lake import Lake


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_run_stamp_prefilter_reaches_the_scan(spark, sf001):
    p = plan(bank.staged_run(spark, sf001, "card", bank.DEFAULT_RUN))
    assert "StringStartsWith(ts_created,2026-03-02)" in p


def test_account_landing_filter_reaches_the_scan(spark, sf001):
    p = plan(bank.staged_run(spark, sf001, "account", bank.DEFAULT_RUN))
    assert "StringEndsWith(file_name,.csv)" in p


def test_history_read_prunes_partitions(spark, sf001, scratch):
    lake = Lake(spark, scratch)
    bank.build_history(spark, sf001, lake)
    run = bank._history_run(lake, bank.DEFAULT_RUN, lake.read(bank.HISTORY).schema)
    p = plan(band_shares(run))
    assert "PartitionFilters: [isnotnull(year" in p
    assert "(hour#" in p and "= 6)" in p


def test_city_list_reaches_the_scan_or_joins(spark, sf001):
    assert "PushedFilters: [In(city" in plan(people.city_members_filter(spark, sf001))
    many = [f"city{i}" for i in range(2000)] + ["Новоозёрск"]
    long_list = people.city_members_filter(spark, sf001, many)
    p = plan(long_list)
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    short = people.city_members_filter(spark, sf001, ["Новоозёрск", None, "Новоозёрск"])
    assert sorted(map(tuple, long_list.collect()), key=repr) == sorted(map(tuple, short.collect()), key=repr)


def test_rank_joins_back_a_broadcast_of_distinct_scores(spark, sf001):
    p = plan(hr.training_score_rank(spark, sf001))
    assert "BroadcastHashJoin" in p


@pytest.mark.parametrize("strategy,marker", [("merge", "SortMergeJoin"), ("broadcast", "BroadcastHashJoin")])
def test_join_strategies_agree(spark, sf001, strategy, marker):
    base = sorted(map(tuple, music.popular_artist_duration(spark, sf001).collect()))
    for pre in (True, False):
        df = music.popular_artist_duration(spark, sf001, strategy=strategy, preaggregate=pre)
        assert marker in plan(df)
        assert sorted(map(tuple, df.collect())) == base


def test_songs_are_aggregated_before_the_join(spark, sf001):
    p = plan(music.popular_artist_duration(spark, sf001, strategy="merge"))
    join_at = p.index("SortMergeJoin")
    assert p.count("HashAggregate", join_at) >= 2


JOBS_WITHOUT_WRITES = [music.country_artist_summary, music.popular_artist_duration, music.artist_song_stats,
                       music.top_artist_frequencies, music.skew_safe_key_count, music.song_name_id_label,
                       hr.training_score_rank, hr.employee_age_stats, people.name_contains_filter,
                       people.age_range_filter, people.city_members_filter, people.city_counts_having,
                       people.city_avg_age, people.surname_extract, people.union_city_stats,
                       text.raw_tokens, text.dot_split_tokens, text.long_tokens, text.digit_tokens,
                       text.tokens_without_ka, text.tokens_starting_a, text.tokens_without_signs,
                       text.token_filter_counts, numbers.sequence_parse, numbers.array_stats,
                       bank.contiguous_balance_bands, bank.client_balance_mart,
                       bank.approx_amount_quantiles, bank.approx_distinct_clients,
                       bank.snapshot_quality_report, bank.batch_completeness]


@pytest.mark.parametrize("job", JOBS_WITHOUT_WRITES, ids=[j.__name__ for j in JOBS_WITHOUT_WRITES])
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p
