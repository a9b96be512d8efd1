"""Reference SQL for the bank jobs, for DuckDB over the source tables as views.

Each constant states what a job returns for its default parameters, in plain
SQL over ``person``, ``card``, ``person_adress`` and ``account``; the tests
compare the Spark jobs with it.  Timestamps are naive UTC.
"""

from itertools import combinations

from ledgerflow.plans.bank import DEFAULT_END, DEFAULT_RUN, DEFAULT_START

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"


def _instant(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_ISO}') "
            f"THEN timezone('UTC', try_cast({col} AS TIMESTAMPTZ)) END")


def _ts(run: str) -> str:
    return f"timezone('UTC', TIMESTAMPTZ '{run}')"


_LANDED_ACCOUNT = ("suffix(file_name, '.csv') AND NOT (guid IS NOT DISTINCT FROM 'guid' "
                   "AND account IS NOT DISTINCT FROM 'account')")

_STAGED_ALL = f"""
  p AS (SELECT guid, gender, age, {_instant('ts_created')} AS ts FROM person),
  c AS (SELECT guid, card_id, amount, {_instant('ts_created')} AS ts FROM card),
  a AS (SELECT guid, province, zip, {_instant('ts_created')} AS ts FROM person_adress),
  acc AS (SELECT guid, account, {_instant('ts_created')} AS ts FROM account WHERE {_LANDED_ACCOUNT}),
  wide_all AS (
    SELECT c.guid, c.card_id, c.amount, p.gender, p.age, a.province, a.zip, acc.account,
           c.ts AS ts_created, year(c.ts)::INT AS year, month(c.ts)::INT AS month,
           day(c.ts)::INT AS day, hour(c.ts)::INT AS hour
    FROM c JOIN p ON c.guid = p.guid AND c.ts = p.ts
           JOIN a ON c.guid = a.guid AND c.ts = a.ts
           JOIN acc ON c.guid = acc.guid AND c.ts = acc.ts)"""


def _wide_run(run: str) -> str:
    return f"""WITH {_STAGED_ALL},
  wide AS (SELECT * FROM wide_all WHERE ts_created = {_ts(run)})"""


def _gap_band(col: str) -> str:
    return f"""CASE WHEN {col} < 500 THEN '<500'
       WHEN {col} BETWEEN 500 AND 1000 THEN '500-1000'
       WHEN {col} BETWEEN 1001 AND 2000 THEN '1001-2000'
       WHEN {col} BETWEEN 2001 AND 3000 THEN '2001-3000'
       WHEN {col} BETWEEN 3001 AND 4000 THEN '3001-4000'
       WHEN {col} BETWEEN 4001 AND 5000 THEN '4001-5000'
       WHEN {col} BETWEEN 5001 AND 6000 THEN '5001-6000'
       ELSE '>6000' END"""


def _contiguous_band(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL THEN 'unknown'
       WHEN {col} < 500 THEN '<500'
       WHEN {col} <= 1000 THEN '500-1000'
       WHEN {col} <= 2000 THEN '1001-2000'
       WHEN {col} <= 3000 THEN '2001-3000'
       WHEN {col} <= 4000 THEN '3001-4000'
       WHEN {col} <= 5000 THEN '4001-5000'
       WHEN {col} <= 6000 THEN '5001-6000'
       ELSE '>6000' END"""


_FLAG = "coalesce(gender = 'Male' AND account = 'Has Account in foreign bank', false)"


def _mart(source: str, band: str) -> str:
    return f"""banded AS (
    SELECT year, month, day, hour, ts_created, {band} AS category, {_FLAG} AS flag FROM {source}),
  counted AS (
    SELECT year, month, day, hour, ts_created, category, count(*) AS n, count_if(flag) AS f
    FROM banded GROUP BY ALL)
SELECT year, month, day, hour, category,
       round(n::DOUBLE / sum(n) OVER (PARTITION BY ts_created) * 100) AS weight,
       round(f::DOUBLE / n * 100) AS mans_weight
FROM counted"""


INGEST_PERSON_SQL = f"""
SELECT guid, gender, age, {_ts(DEFAULT_RUN)} AS ts_created FROM person
WHERE {_instant('ts_created')} = {_ts(DEFAULT_RUN)}"""

INGEST_CARD_SQL = f"""
SELECT guid, card_id, amount, {_ts(DEFAULT_RUN)} AS ts_created FROM card
WHERE {_instant('ts_created')} = {_ts(DEFAULT_RUN)}"""

INGEST_ADDRESS_SQL = f"""
SELECT guid, province, zip, {_ts(DEFAULT_RUN)} AS ts_created FROM person_adress
WHERE {_instant('ts_created')} = {_ts(DEFAULT_RUN)}"""

INGEST_ACCOUNT_SQL = f"""
SELECT guid, account, {_ts(DEFAULT_RUN)} AS ts_created FROM account
WHERE {_LANDED_ACCOUNT} AND {_instant('ts_created')} = {_ts(DEFAULT_RUN)}"""

WIDE_HISTORY_SQL = f"""{_wide_run(DEFAULT_RUN)}
SELECT * FROM wide"""

BALANCE_MART_SQL = f"""{_wide_run(DEFAULT_RUN)},
{_mart('wide', _gap_band('amount'))}"""

MART_PUBLISH_SQL = f"""{_wide_run(DEFAULT_RUN)},
  mart AS (WITH {_mart('wide', _gap_band('amount'))})
SELECT 'datamart_' || strftime({_ts(DEFAULT_RUN)}, '%Y%m%d') || '_UTC'
       || strftime({_ts(DEFAULT_RUN)}, '%H') AS table_name, category, weight, mans_weight
FROM mart"""

MART_BACKFILL_SQL = f"""WITH {_STAGED_ALL},
  wide AS (SELECT * FROM wide_all
           WHERE ts_created BETWEEN {_ts(DEFAULT_START)} AND {_ts(DEFAULT_END)}),
{_mart('wide', _gap_band('amount'))}"""

CONTIGUOUS_BALANCE_BANDS_SQL = f"""{_wide_run(DEFAULT_RUN)},
{_mart('wide', _contiguous_band('amount'))}"""

CLIENT_BALANCE_MART_SQL = f"""{_wide_run(DEFAULT_RUN)},
  cards AS (SELECT year, month, day, hour, ts_created, guid, card_id, max(amount) AS amount,
                   bool_or({_FLAG}) AS flag FROM wide GROUP BY ALL),
  clients AS (SELECT year, month, day, hour, ts_created, guid, sum(amount) AS balance,
                     bool_or(flag) AS flag FROM cards GROUP BY ALL),
  counted AS (SELECT year, month, day, hour, ts_created, {_gap_band('balance')} AS category,
                     count(*) AS clients, count_if(flag) AS f FROM clients GROUP BY ALL)
SELECT year, month, day, hour, category, clients,
       round(clients::DOUBLE / sum(clients) OVER (PARTITION BY ts_created) * 100) AS weight,
       round(f::DOUBLE / clients * 100) AS mans_weight
FROM counted"""

CUSTOMER_SEGMENT_SQL = f"""WITH {_STAGED_ALL}
SELECT p.guid, c.card_id, c.amount, p.gender, p.age, a.province, a.zip
FROM p JOIN c ON p.guid = c.guid AND p.ts = c.ts JOIN a ON p.guid = a.guid AND p.ts = a.ts
WHERE p.ts = {_ts(DEFAULT_RUN)} AND p.gender = 'Female' AND p.age > 50 AND c.amount > 3000
  AND a.province = 'QC' AND starts_with(a.zip, '8')"""

_EXTRACT_UNION = """
  SELECT 'person' AS table_name, ts_created, guid FROM person
  UNION ALL SELECT 'card', ts_created, guid FROM card
  UNION ALL SELECT 'person_adress', ts_created, guid FROM person_adress
  UNION ALL SELECT 'account', ts_created, guid FROM account"""

_DISTINCT_ROWS = """
  SELECT 'person' AS table_name, ts_created, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM person) GROUP BY ALL
  UNION ALL SELECT 'card', ts_created, count(*) FROM (SELECT DISTINCT * FROM card) GROUP BY ALL
  UNION ALL SELECT 'person_adress', ts_created, count(*)
  FROM (SELECT DISTINCT * FROM person_adress) GROUP BY ALL
  UNION ALL SELECT 'account', ts_created, count(*) FROM (SELECT DISTINCT * FROM account) GROUP BY ALL"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
WITH allrows AS ({_EXTRACT_UNION}),
  dr AS ({_DISTINCT_ROWS}),
  g AS (SELECT DISTINCT table_name, ts_created, guid, {_instant('ts_created')} AS inst
        FROM allrows WHERE guid IS NOT NULL),
  presence AS (SELECT inst, guid, count(DISTINCT table_name) AS tables FROM g
               WHERE inst IS NOT NULL GROUP BY ALL),
  gs AS (SELECT g.table_name, g.ts_created, count(*) AS distinct_guids,
                count_if(g.inst IS NULL OR presence.tables IS DISTINCT FROM 4) AS unmatched_guids
         FROM g LEFT JOIN presence ON g.inst = presence.inst AND g.guid = presence.guid
         GROUP BY ALL),
  rs AS (SELECT table_name, ts_created, count(*) AS rows, count_if(guid IS NULL) AS null_guids
         FROM allrows GROUP BY ALL)
SELECT rs.table_name, rs.ts_created, {_instant('rs.ts_created')} AS run_instant, rows,
       dr.distinct_rows, coalesce(distinct_guids, 0) AS distinct_guids,
       coalesce(unmatched_guids, 0) AS unmatched_guids, null_guids
FROM rs JOIN dr ON rs.table_name = dr.table_name AND rs.ts_created = dr.ts_created
LEFT JOIN gs ON rs.table_name = gs.table_name AND rs.ts_created = gs.ts_created"""

BATCH_COMPLETENESS_SQL = f"""WITH {_STAGED_ALL},
  instants AS (
    SELECT {_instant('ts_created')} AS i, 'person' AS t, true AS counted FROM person
    UNION ALL SELECT {_instant('ts_created')}, 'card', true FROM card
    UNION ALL SELECT {_instant('ts_created')}, 'address', true FROM person_adress
    UNION ALL SELECT {_instant('ts_created')}, 'account', {_LANDED_ACCOUNT} FROM account),
  per_run AS (
    SELECT i AS run_instant,
           count_if(t = 'person' AND counted) AS person_rows,
           count_if(t = 'card' AND counted) AS card_rows,
           count_if(t = 'address' AND counted) AS address_rows,
           count_if(t = 'account' AND counted) AS account_rows
    FROM instants WHERE i IS NOT NULL GROUP BY i),
  w AS (SELECT ts_created, count(*) AS n FROM wide_all GROUP BY ALL)
SELECT run_instant, person_rows, card_rows, address_rows, account_rows,
       coalesce(w.n, 0) AS wide_rows,
       person_rows > 0 AND card_rows > 0 AND address_rows > 0 AND account_rows > 0 AS complete
FROM per_run LEFT JOIN w ON per_run.run_instant = w.ts_created"""

TABLE_AUDIT_SQL = """
SELECT 'person' AS table_name, true AS table_exists, count(*) AS row_count FROM person
UNION ALL SELECT 'card', true, count(*) FROM card
UNION ALL SELECT 'person_adress', true, count(*) FROM person_adress
UNION ALL SELECT 'account', true, count(*) FROM account
UNION ALL SELECT 'songs', true, count(*) FROM songs
UNION ALL SELECT 'artists', true, count(*) FROM artists
UNION ALL SELECT 'people', true, count(*) FROM people
UNION ALL SELECT 'hr_data', true, count(*) FROM hr_data
UNION ALL SELECT 'prose_lines', true, count(*) FROM prose_lines
UNION ALL SELECT 'array_text', true, count(*) FROM array_text
UNION ALL SELECT 'missing_table', false, NULL"""

ACCOUNT_LANDING_SQL = f"""
SELECT guid, account, file_name, {_instant('ts_created')} AS ts_created FROM account
WHERE {_LANDED_ACCOUNT}"""

_STEPS = """steps AS (SELECT ts_created AS run, lag(ts_created) OVER (ORDER BY ts_created) AS previous
            FROM (SELECT DISTINCT ts_created FROM held)),
  now AS (SELECT run, previous, held.* FROM held JOIN steps ON ts_created = run WHERE previous IS NOT NULL),
  before AS (SELECT run, previous, held.* FROM held JOIN steps ON ts_created = previous)"""

CLIENT_BAND_MOVES_SQL = f"""WITH {_STAGED_ALL},
  cards AS (SELECT ts_created, guid, card_id, max(amount) AS amount FROM wide_all GROUP BY ALL),
  clients AS (SELECT ts_created, guid, sum(amount) AS balance FROM cards GROUP BY ALL),
  held AS (SELECT ts_created, guid, {_contiguous_band('balance')} AS category FROM clients),
  {_STEPS}
SELECT coalesce(now.run, before.run) AS run_instant, coalesce(now.previous, before.previous) AS previous_instant,
       coalesce(before.category, 'none') AS from_category, coalesce(now.category, 'none') AS to_category, count(*) AS clients
FROM now FULL JOIN before ON now.run = before.run AND now.guid = before.guid
GROUP BY ALL"""

MART_BAND_DRIFT_SQL = f"""WITH {_STAGED_ALL},
  mart AS (WITH {_mart('wide_all', _gap_band('amount'))}),
  held AS (SELECT make_timestamp(year, month, day, hour, 0, 0) AS ts_created, category, weight, mans_weight FROM mart),
  {_STEPS}
SELECT coalesce(now.run, before.run) AS run_instant, coalesce(now.previous, before.previous) AS previous_instant,
       coalesce(now.category, before.category) AS category,
       coalesce(now.weight, 0) - coalesce(before.weight, 0) AS weight_change,
       now.mans_weight - before.mans_weight AS mans_weight_change
FROM now FULL JOIN before ON now.run = before.run AND now.category = before.category"""

CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH stamped AS (SELECT guid, province, zip, {_instant('ts_created')} AS ts FROM person_adress),
  snapshots AS (SELECT * FROM stamped WHERE ts IS NOT NULL QUALIFY row_number() OVER (
                  PARTITION BY guid, ts ORDER BY province NULLS FIRST, zip NULLS FIRST) = 1),
  periods AS (SELECT * FROM snapshots WINDOW w AS (PARTITION BY guid ORDER BY ts)
              QUALIFY row_number() OVER w = 1 OR lag(province) OVER w IS DISTINCT FROM province
                      OR lag(zip) OVER w IS DISTINCT FROM zip)
SELECT guid, province, zip, ts AS valid_from, lead(ts) OVER (PARTITION BY guid ORDER BY ts) AS valid_to FROM periods"""


def _first_rows(source: str, values: str) -> str:
    order = ", ".join(f"{v.strip()} NULLS FIRST" for v in values.split(","))
    return (f"(SELECT guid, ts, {values} FROM {source} WHERE ts IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY guid, ts ORDER BY {order}) = 1)")


WIDE_AS_OF_SQL = f"""WITH {_STAGED_ALL},
  moments AS (SELECT DISTINCT guid, ts FROM c WHERE ts IS NOT NULL),
  person_at AS (SELECT m.guid, m.ts, max(x.ts) AS at FROM moments m JOIN p x ON x.guid = m.guid AND x.ts <= m.ts GROUP BY ALL),
  address_at AS (SELECT m.guid, m.ts, max(x.ts) AS at FROM moments m JOIN a x ON x.guid = m.guid AND x.ts <= m.ts GROUP BY ALL),
  account_at AS (SELECT m.guid, m.ts, max(x.ts) AS at FROM moments m JOIN acc x ON x.guid = m.guid AND x.ts <= m.ts GROUP BY ALL)
SELECT c.guid, card_id, amount, gender, age, province, zip, account, c.ts AS ts_created,
       person_at.at AS person_ts, address_at.at AS address_ts, account_at.at AS account_ts,
       year(c.ts)::INT AS year, month(c.ts)::INT AS month, day(c.ts)::INT AS day, hour(c.ts)::INT AS hour
FROM c JOIN person_at ON person_at.guid = c.guid AND person_at.ts = c.ts
  JOIN address_at ON address_at.guid = c.guid AND address_at.ts = c.ts
  JOIN account_at ON account_at.guid = c.guid AND account_at.ts = c.ts
  JOIN {_first_rows('p', 'gender, age')} p1 ON p1.guid = c.guid AND p1.ts = person_at.at
  JOIN {_first_rows('a', 'province, zip')} a1 ON a1.guid = c.guid AND a1.ts = address_at.at
  JOIN {_first_rows('acc', 'account')} acc1 ON acc1.guid = c.guid AND acc1.ts = account_at.at"""

CARD_CHANGE_LOG_SQL = f"""WITH {_STAGED_ALL},
  held AS (SELECT ts, card_id, guid, amount FROM c WHERE epoch_us(ts) % 7200000000 = 0
           QUALIFY row_number() OVER (PARTITION BY ts, card_id ORDER BY guid NULLS FIRST, amount NULLS FIRST) = 1),
  steps AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS previous FROM (SELECT DISTINCT ts FROM held)),
  now AS (SELECT held.*, true AS here FROM held),
  before AS (SELECT steps.ts AS run, held.*, true AS here FROM held JOIN steps ON held.ts = steps.previous)
SELECT coalesce(now.ts, before.run) AS run_instant, coalesce(now.card_id, before.card_id) AS card_id,
       CASE WHEN now.here IS NULL THEN 'removed' WHEN before.here IS NULL THEN 'added' ELSE 'changed' END AS change,
       now.guid, now.amount, before.guid AS previous_guid, before.amount AS previous_amount
FROM now FULL JOIN before ON now.ts = before.run AND now.card_id = before.card_id
WHERE now.here IS NULL OR before.here IS NULL OR now.guid IS DISTINCT FROM before.guid OR now.amount IS DISTINCT FROM before.amount"""

# The exact numbers, which the estimates come close to.
DISTINCT_CLIENTS_BY_RANGE_SQL = f"""WITH {_STAGED_ALL},
  held AS (SELECT DISTINCT ts_created, guid FROM wide_all), runs AS (SELECT DISTINCT ts_created FROM held)
SELECT f.ts_created AS from_instant, t.ts_created AS to_instant, count(DISTINCT held.ts_created) AS runs, count(DISTINCT guid)::DOUBLE AS clients
FROM runs f JOIN runs t ON f.ts_created <= t.ts_created JOIN held ON held.ts_created BETWEEN f.ts_created AND t.ts_created
GROUP BY ALL"""

_SPACE = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _folded(column: str) -> str:
    return f"coalesce(lower(regexp_replace({column}, '^{_SPACE}+|{_SPACE}+$', '', 'g')), 'unknown') AS {column}"


def _cube_rows(columns: tuple[str, ...]) -> str:
    chosen = ", ".join(c if c in columns else f"NULL::VARCHAR AS {c}" for c in ("province", "gender", "account"))
    return f"SELECT ts_created, guid, card_id, amount, {chosen} FROM folded"


CLIENT_BALANCE_CUBE_SQL = f"""WITH {_STAGED_ALL},
  folded AS (SELECT ts_created, guid, card_id, amount, {_folded('province')}, {_folded('gender')}, {_folded('account')} FROM wide_all),
  g AS ({' UNION ALL '.join(_cube_rows(some) for size in range(4) for some in combinations(('province', 'gender', 'account'), size))}),
  cards AS (SELECT ts_created, province, gender, account, card_id, max(amount) AS amount FROM g GROUP BY ALL),
  sums AS (SELECT ts_created, province, gender, account, count(*) AS cards, sum(amount)::DECIMAL(24,2) AS balance FROM cards GROUP BY ALL),
  clients AS (SELECT ts_created, province, gender, account, count(DISTINCT guid) AS clients FROM g GROUP BY ALL)
SELECT c.ts_created AS run_instant, c.province, c.gender, c.account, clients, cards, balance
FROM clients c JOIN sums s ON c.ts_created = s.ts_created AND c.province IS NOT DISTINCT FROM s.province
  AND c.gender IS NOT DISTINCT FROM s.gender AND c.account IS NOT DISTINCT FROM s.account"""

MISSING_EXTRACT_ALERTS_SQL = f"""
WITH stamped AS (
    SELECT 'person' AS table_name, {_instant('ts_created')} AS ts FROM person
    UNION ALL SELECT 'card', {_instant('ts_created')} FROM card
    UNION ALL SELECT 'person_adress', {_instant('ts_created')} FROM person_adress
    UNION ALL SELECT 'account', {_instant('ts_created')} FROM account WHERE {_LANDED_ACCOUNT}),
  seen AS (SELECT DISTINCT * FROM stamped WHERE epoch_us(ts) % 7200000000 = 0),
  due AS (SELECT unnest(generate_series(min(ts), max(ts) - INTERVAL 2 HOUR, INTERVAL 2 HOUR)) AS ts FROM seen)
SELECT due.ts AS run_instant, t.table_name
FROM due CROSS JOIN (VALUES ('person'), ('card'), ('person_adress'), ('account')) t(table_name)
  LEFT JOIN seen ON seen.ts = due.ts AND seen.table_name = t.table_name
WHERE seen.ts IS NULL"""

FORMER_CLIENT_ERASURE_SQL = f"""WITH {_STAGED_ALL},
  extracts AS (
    SELECT 'person' AS table_name, guid, {_instant('ts_created')} AS i, false AS header FROM person
    UNION ALL SELECT 'card', guid, {_instant('ts_created')}, false FROM card
    UNION ALL SELECT 'person_adress', guid, {_instant('ts_created')}, false FROM person_adress
    UNION ALL SELECT 'account', guid, {_instant('ts_created')},
                     guid IS NOT DISTINCT FROM 'guid' AND account IS NOT DISTINCT FROM 'account' FROM account),
  latest AS (SELECT max(ts_created) AS t FROM wide_all),
  former AS (
    SELECT guid FROM extracts, latest WHERE guid IS NOT NULL AND t IS NOT NULL
    GROUP BY guid, t HAVING coalesce(max(i) < t, true)),
  stored AS (SELECT * FROM extracts UNION ALL SELECT 'wide_history', guid, ts_created, false FROM wide_all),
  marked AS (
    SELECT s.*, f.guid IS NOT NULL AND NOT s.header AS gone FROM stored s LEFT JOIN former f ON s.guid = f.guid)
SELECT table_name, i AS run_instant, count_if(gone) AS erased_rows, count_if(NOT gone) AS kept_rows
FROM marked GROUP BY ALL"""
