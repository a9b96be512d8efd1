"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from ledgerflow.plans import bank, bank_sql, clients, erasure, hr, hr_sql, music, music_sql, numbers, numbers_sql
from ledgerflow.plans import people, people_sql, run_changes, staff, staff_sql, text, text_sql
from ledgerflow.streaming import account_landing, chart_totals, extract_alerts, mart_refresh
from tests.oracle import assert_same_rows

CASES = [
    (numbers.sequence_parse, numbers_sql.SEQUENCE_PARSE_SQL),
    (numbers.kth_from_end, numbers_sql.KTH_FROM_END_SQL),
    (numbers.array_stats, numbers_sql.ARRAY_STATS_SQL),
    (bank.ingest_person_snapshot, bank_sql.INGEST_PERSON_SQL),
    (bank.ingest_card_snapshot, bank_sql.INGEST_CARD_SQL),
    (bank.ingest_address_snapshot, bank_sql.INGEST_ADDRESS_SQL),
    (bank.ingest_account_csv, bank_sql.INGEST_ACCOUNT_SQL),
    (bank.wide_history, bank_sql.WIDE_HISTORY_SQL),
    (bank.balance_mart, bank_sql.BALANCE_MART_SQL),
    (bank.mart_publish, bank_sql.MART_PUBLISH_SQL),
    (bank.scheduled_mart_run, bank_sql.BALANCE_MART_SQL),
    (bank.mart_backfill, bank_sql.MART_BACKFILL_SQL),
    (mart_refresh.mart_incremental, bank_sql.MART_BACKFILL_SQL),
    (bank.customer_segment, bank_sql.CUSTOMER_SEGMENT_SQL),
    (bank.table_audit, bank_sql.TABLE_AUDIT_SQL),
    (bank.contiguous_balance_bands, bank_sql.CONTIGUOUS_BALANCE_BANDS_SQL),
    (bank.client_balance_mart, bank_sql.CLIENT_BALANCE_MART_SQL),
    (bank.snapshot_quality_report, bank_sql.SNAPSHOT_QUALITY_REPORT_SQL),
    (bank.batch_completeness, bank_sql.BATCH_COMPLETENESS_SQL),
    (account_landing.account_landing_stream, bank_sql.ACCOUNT_LANDING_SQL),
    (music.country_artist_summary, music_sql.COUNTRY_ARTIST_SUMMARY_SQL),
    (music.popular_artist_duration, music_sql.POPULAR_ARTIST_DURATION_SQL),
    (music.popular_artist_duration_merge, music_sql.POPULAR_ARTIST_DURATION_SQL),
    (music.popular_artist_duration_broadcast, music_sql.POPULAR_ARTIST_DURATION_SQL),
    (music.artist_song_stats, music_sql.ARTIST_SONG_STATS_SQL),
    (music.top_artist_frequencies, music_sql.TOP_ARTIST_FREQUENCIES_SQL),
    (music.skew_safe_key_count, music_sql.SKEW_SAFE_KEY_COUNT_SQL),
    (music.plain_key_count, music_sql.SKEW_SAFE_KEY_COUNT_SQL),
    (music.song_name_id_label, music_sql.SONG_NAME_ID_LABEL_SQL),
    (music.approx_top_artists, music_sql.APPROX_TOP_ARTISTS_SQL),
    (hr.training_score_rank, hr_sql.TRAINING_SCORE_RANK_SQL),
    (hr.employee_age_stats, hr_sql.EMPLOYEE_AGE_STATS_SQL),
    (hr.struct_key_age_stats, hr_sql.EMPLOYEE_AGE_STATS_SQL),
    (people.people_typed_load, people_sql.PEOPLE_TYPED_LOAD_SQL),
    (people.phone_format_check, people_sql.PHONE_FORMAT_CHECK_SQL),
    (people.name_contains_filter, people_sql.NAME_CONTAINS_FILTER_SQL),
    (people.age_range_filter, people_sql.AGE_RANGE_FILTER_SQL),
    (people.city_members_filter, people_sql.CITY_MEMBERS_FILTER_SQL),
    (people.city_counts_having, people_sql.CITY_COUNTS_HAVING_SQL),
    (people.city_avg_age, people_sql.CITY_AVG_AGE_SQL),
    (people.surname_extract, people_sql.SURNAME_EXTRACT_SQL),
    (people.union_city_stats, people_sql.UNION_CITY_STATS_SQL),
    (people.people_csv_export, people_sql.PEOPLE_CSV_EXPORT_SQL),
    (text.raw_tokens, text_sql.RAW_TOKENS_SQL),
    (text.dot_split_tokens, text_sql.DOT_SPLIT_TOKENS_SQL),
    (text.long_tokens, text_sql.LONG_TOKENS_SQL),
    (text.digit_tokens, text_sql.DIGIT_TOKENS_SQL),
    (text.tokens_without_ka, text_sql.TOKENS_WITHOUT_KA_SQL),
    (text.tokens_starting_a, text_sql.TOKENS_STARTING_A_SQL),
    (text.tokens_without_signs, text_sql.TOKENS_WITHOUT_SIGNS_SQL),
    (text.token_filter_counts, text_sql.TOKEN_FILTER_COUNTS_SQL),
    (text.text_round_trip, text_sql.TEXT_ROUND_TRIP_SQL),
    (run_changes.client_band_moves, bank_sql.CLIENT_BAND_MOVES_SQL),
    (run_changes.mart_band_drift, bank_sql.MART_BAND_DRIFT_SQL),
    (run_changes.customer_address_history, bank_sql.CUSTOMER_ADDRESS_HISTORY_SQL),
    (chart_totals.chart_day_totals, music_sql.CHART_DAY_TOTALS_SQL),
    (music.unmatched_chart_artists, music_sql.UNMATCHED_CHART_ARTISTS_SQL),
    (staff.department_salary_stats, staff_sql.DEPARTMENT_SALARY_STATS_SQL),
    (people.people_phone_repair, people_sql.PEOPLE_PHONE_REPAIR_SQL),
    (staff.hr_csv_inferred_types, staff_sql.HR_CSV_INFERRED_TYPES_SQL),
    (clients.wide_as_of, bank_sql.WIDE_AS_OF_SQL),
    (clients.card_change_log, bank_sql.CARD_CHANGE_LOG_SQL),
    (clients.client_balance_cube, bank_sql.CLIENT_BALANCE_CUBE_SQL),
    (erasure.former_client_erasure, bank_sql.FORMER_CLIENT_ERASURE_SQL),
    (extract_alerts.missing_extract_alerts, bank_sql.MISSING_EXTRACT_ALERTS_SQL),
    (music.misspelt_chart_artists, music_sql.MISSPELT_CHART_ARTISTS_SQL),
    (music.artist_weekly_chart, music_sql.ARTIST_WEEKLY_CHART_SQL),
    (text.phrase_search, text_sql.PHRASE_SEARCH_SQL),
]

ORDERED = {hr.employee_age_stats, hr.struct_key_age_stats, people.union_city_stats}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, scale):
    from tests.oracle import data_dir
    base = data_dir(scale)
    assert_same_rows(job(spark, base), base, sql, ordered=job in ORDERED)
