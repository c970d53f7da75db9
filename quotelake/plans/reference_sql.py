"""Reference SQL (DuckDB dialect) stating what each job in ``quotelake.plans.jobs`` returns.

Each constant is a standalone query over the tables registered as views under their names
(``snapshots``, ``listings``, ``stocks``, ...), with the same whole-data parameters as the job.
The test suite runs them in DuckDB and compares the Spark results with them. They restate the
rules independently of the Spark code; nothing in the library executes them.
"""

# --- shared expressions ----------------------------------------------------------------------

_CAPTURE_TIME = (
    "TRY_CAST(NULLIF(regexp_extract({c}, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}'), '') AS TIMESTAMP)"
)
_TRADING_DAY = (
    "CAST(TRY_CAST(NULLIF(regexp_extract({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), '') AS DATE) AS TIMESTAMP)"
)
_FREE_NUMBER = (
    "(CASE WHEN replace(replace({c}, ' ', ''), ',', '') <> '-' THEN TRY_CAST(NULLIF(regexp_extract("
    "replace(replace({c}, ' ', ''), ',', ''), '[+-]?[0-9]*\\.?[0-9]+'), '') AS DOUBLE) END)"
)
_WHOLE = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_STRICT_NUMBER = (
    "(CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '-' AND "
    "regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), " + _WHOLE + ") "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"
)
_COMMA_NUMBER = (
    "(CASE WHEN replace(replace({c}, ',', '.'), ' ', '') IN ('-', '') "
    "OR lower(replace(replace({c}, ',', '.'), ' ', '')) = 'nan' THEN NULL "
    "WHEN regexp_full_match(replace(replace({c}, ',', '.'), ' ', ''), " + _WHOLE + ") "
    "THEN TRY_CAST(replace(replace({c}, ',', '.'), ' ', '') AS DOUBLE) END)"
)


def _e(template: str, column: str) -> str:
    return template.format(c=column)


_LISTING_FILE = (
    "starts_with(file_name, 'Euronext_Equities_') AND "
    "(suffix(lower(file_name), '.csv') OR suffix(lower(file_name), '.xlsx'))"
)

_FOLDED_COLUMNS = """
    coalesce(ticker, symbol) AS ticker,
    coalesce(company, company_name, name) AS name,
    coalesce(price, closing_price, last_price, last) AS price,
    coalesce(currency, trading_currency) AS currency,
    coalesce(open, open_price) AS open,
    coalesce(high, high_price) AS high,
    coalesce(low, low_price) AS low,
    coalesce(last_trade_time, last_trade_mic_time, last_date_time) AS last_trade_time"""

COALESCED_LISTINGS_SQL = f"""
SELECT file_name, {_FOLDED_COLUMNS},
    isin, volume, closing_price_datetime, market
FROM listings
"""

_FOLDED = f"""
    SELECT file_name, {_e(_TRADING_DAY, 'file_name')} AS date, {_FOLDED_COLUMNS},
        isin, volume, market
    FROM listings WHERE {_LISTING_FILE}"""

DEDUPED_LISTINGS_SQL = f"""
WITH folded AS ({_FOLDED})
SELECT min(file_name) AS file_name, date, ticker, name, price, currency, open, high, low,
    last_trade_time, isin, volume, market
FROM folded
GROUP BY date, ticker, name, price, currency, open, high, low, last_trade_time, isin, volume, market
"""

_LISTING_ORDER = (
    "date ASC NULLS LAST, file_name ASC NULLS FIRST, ticker ASC NULLS FIRST, name ASC NULLS FIRST, "
    "price ASC NULLS FIRST, currency ASC NULLS FIRST, open ASC NULLS FIRST, high ASC NULLS FIRST, "
    "low ASC NULLS FIRST, last_trade_time ASC NULLS FIRST, volume ASC NULLS FIRST, market ASC NULLS FIRST"
)

NEXT_OPEN_AS_CLOSE_SQL = f"""
WITH deduped AS ({DEDUPED_LISTINGS_SQL})
SELECT file_name, date, isin, open,
    lead(open) OVER (PARTITION BY isin ORDER BY {_LISTING_ORDER}) AS close
FROM deduped WHERE isin IS NOT NULL
"""

_CLEAN_LISTINGS_BODY = f"""
    WITH deduped AS ({DEDUPED_LISTINGS_SQL.replace("FROM folded", "FROM folded WHERE isin IS NOT NULL")}),
    closed AS (
        SELECT *, lead(open) OVER (PARTITION BY isin ORDER BY {_LISTING_ORDER}) AS close FROM deduped
    ),
    typed AS (
        SELECT file_name, date, ticker, name, isin, currency,
            coalesce(upper(currency) = 'EUR', false) AS pea, price, open,
            {_e(_STRICT_NUMBER, 'high')} AS high, {_e(_STRICT_NUMBER, 'low')} AS low,
            close, volume, last_trade_time, market
        FROM closed
    )
    SELECT * FROM typed
    WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
        AND ticker IS NOT NULL AND NOT suffix(ticker, 'NV')"""

CLEAN_LISTINGS_SQL = _CLEAN_LISTINGS_BODY

_CLEAN_SNAPSHOTS_BODY = f"""
    SELECT directory, file_name, {_e(_CAPTURE_TIME, 'file_name')} AS date,
        substring(symbol, 1, 3) AS boursorama, substring(symbol, 4) AS symbol, name, last, volume
    FROM snapshots
    WHERE symbol IS NOT NULL AND NOT suffix(substring(symbol, 4), 'NV')
        AND (volume IS NULL OR NOT volume = 0)"""

CLEAN_SNAPSHOTS_SQL = _CLEAN_SNAPSHOTS_BODY

_BOTH_CLEAN = f"WITH cs AS ({_CLEAN_SNAPSHOTS_BODY}), cl AS ({_CLEAN_LISTINGS_BODY})"

_STACKED = f"""
    SELECT directory, file_name, date, name, NULL::VARCHAR AS isin, boursorama, symbol,
        NULL::VARCHAR AS ticker, last, NULL::VARCHAR AS price, NULL::VARCHAR AS currency,
        NULL::BOOLEAN AS pea, NULL::VARCHAR AS open, NULL::DOUBLE AS high, NULL::DOUBLE AS low,
        NULL::VARCHAR AS close, volume, NULL::VARCHAR AS last_trade_time, NULL::VARCHAR AS market
    FROM {{snapshot_source}}
    UNION ALL
    SELECT NULL, file_name, date, name, isin, NULL, NULL, ticker, NULL, price, currency, pea, open,
        high, low, close, {_e(_FREE_NUMBER, 'volume')}, last_trade_time, market
    FROM cl"""

UNION_FEEDS_SQL = f"""
{_BOTH_CLEAN}
{_STACKED.format(snapshot_source="cs")}
"""

MERGED_FEEDS_SQL = f"""
{_BOTH_CLEAN},
listed AS (SELECT * FROM cs WHERE name IN (SELECT name FROM cl WHERE name IS NOT NULL)),
mapping AS (SELECT name, max(isin) AS isin FROM cl WHERE name IS NOT NULL GROUP BY name),
stacked AS ({_STACKED.format(snapshot_source="listed")})
SELECT s.directory, s.file_name, s.date, s.name, coalesce(s.isin, m.isin) AS isin, s.boursorama,
    s.symbol, s.ticker, s.last, s.price, s.currency, s.pea, s.open, s.high, s.low, s.close,
    s.volume, s.last_trade_time, s.market
FROM stacked s LEFT JOIN mapping m ON s.name = m.name
"""

LISTED_NAMES_ONLY_SQL = f"""
{_BOTH_CLEAN}
SELECT * FROM cs WHERE name IN (SELECT name FROM cl WHERE name IS NOT NULL)
"""

BACKFILL_ISIN_SQL = f"""
{_BOTH_CLEAN},
names AS (SELECT name FROM cs UNION SELECT name FROM cl),
mapping AS (SELECT name, max(isin) AS isin FROM cl WHERE name IS NOT NULL GROUP BY name)
SELECT n.name, m.isin FROM names n LEFT JOIN mapping m ON n.name = m.name WHERE n.name IS NOT NULL
"""

_MATCHED = f"""
    SELECT coalesce(l.symbol, r.ticker) AS symbol, l.name AS snapshot_name, r.name AS listing_name,
        coalesce(l.name, r.name) AS name, l.boursorama, r.isin, r.ticker
    FROM (SELECT DISTINCT name, symbol, boursorama FROM cs) l
    FULL OUTER JOIN (SELECT DISTINCT name, isin, ticker FROM cl) r ON l.symbol = r.ticker"""

MATCH_COMPANIES_SQL = f"""
{_BOTH_CLEAN}
{_MATCHED}
"""

_IDENTITY_ORDER = (
    "symbol ASC NULLS LAST, snapshot_name ASC NULLS LAST, boursorama ASC NULLS LAST, "
    "isin ASC NULLS LAST, listing_name ASC NULLS LAST"
)

DENSE_COMPANY_IDS_SQL = f"""
{_BOTH_CLEAN}, matched AS ({_MATCHED})
SELECT row_number() OVER (ORDER BY {_IDENTITY_ORDER}) - 1 AS id,
    symbol, snapshot_name, listing_name, boursorama, isin
FROM matched
"""

_FIRST_MARKETS = "SELECT substring(boursorama, 1, 3) AS prefix, min(id) AS mid FROM markets GROUP BY 1"

FIRST_MARKET_PER_PREFIX_SQL = _FIRST_MARKETS

BUILD_COMPANIES_SQL = f"""
{_BOTH_CLEAN}, matched AS ({_MATCHED}), firsts AS ({_FIRST_MARKETS})
SELECT row_number() OVER (ORDER BY {_IDENTITY_ORDER}) - 1 AS id, m.name,
    coalesce(f.mid, -1) AS mid, m.symbol, m.isin, m.boursorama, m.ticker AS euronext,
    false AS pea, '' AS sector1, '' AS sector2, '' AS sector3
FROM matched m LEFT JOIN firsts f ON substring(m.boursorama, 1, 3) = f.prefix
"""

ASSIGN_MARKET_SQL = f"""
WITH firsts AS ({_FIRST_MARKETS})
SELECT c.id, c.boursorama, coalesce(f.mid, -1) AS mid
FROM companies c LEFT JOIN firsts f ON substring(c.boursorama, 1, 3) = f.prefix
"""

COMPANY_DEFAULTS_SQL = """
SELECT id, name, coalesce(mid, -1) AS mid, symbol, isin, boursorama, euronext, false AS pea,
    '' AS sector1, '' AS sector2, '' AS sector3
FROM companies
"""

DISTINCT_IDENTITIES_SQL = f"""
{_BOTH_CLEAN}
SELECT 'intraday' AS feed, name, symbol, boursorama, NULL::VARCHAR AS isin, NULL::VARCHAR AS euronext
FROM (SELECT DISTINCT name, symbol, boursorama FROM cs)
UNION ALL
SELECT 'daily', name, ticker, NULL, isin, ticker FROM (SELECT DISTINCT name, isin, ticker FROM cl)
"""

TICKS_TO_COMPANIES_SQL = f"""
WITH cs AS ({_CLEAN_SNAPSHOTS_BODY})
SELECT cs.date, cs.name, cs.symbol, cs.last, cs.volume, c.id AS cid
FROM cs JOIN companies c ON cs.name = c.name
"""

BUILD_STOCKS_SQL = f"""
WITH cs AS ({_CLEAN_SNAPSHOTS_BODY})
SELECT cs.date, c.id AS cid, {_e(_FREE_NUMBER, 'cs.last')} AS value, cs.volume
FROM cs JOIN companies c ON cs.name = c.name
"""

UNMATCHED_TICK_AUDIT_SQL = f"""
WITH cs AS ({_CLEAN_SNAPSHOTS_BODY}),
names AS (SELECT DISTINCT name FROM companies WHERE name IS NOT NULL)
SELECT coalesce(sum(CASE WHEN n.name IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS unmatched,
    coalesce(sum(CASE WHEN n.name IS NULL THEN 0 ELSE 1 END), 0)::BIGINT AS matched
FROM cs LEFT JOIN names n ON cs.name = n.name
"""

LISTINGS_TO_COMPANIES_SQL = f"""
WITH cl AS ({_CLEAN_LISTINGS_BODY})
SELECT cl.date, cl.isin, cl.ticker, cl.open, cl.close, cl.high, cl.low, cl.volume,
    coalesce(c.id, -1) AS cid
FROM cl LEFT JOIN companies c ON cl.isin = c.isin
"""

BUILD_DAYSTOCKS_SQL = f"""
WITH cl AS ({_CLEAN_LISTINGS_BODY}),
bars AS (
    SELECT cl.date, coalesce(c.id, -1) AS cid, {_e(_FREE_NUMBER, 'cl.open')} AS open,
        {_e(_FREE_NUMBER, 'cl.close')} AS close, cl.high, cl.low,
        {_e(_FREE_NUMBER, 'cl.volume')} AS volume
    FROM cl LEFT JOIN companies c ON cl.isin = c.isin
)
SELECT date, cid, open, close, high, low, volume, (high + low) / 2 AS mean, high - low AS std
FROM bars WHERE volume IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
"""

# --- single steps on raw rows -------------------------------------------------------------------

DEDUPE_LISTINGS_SQL = DEDUPED_LISTINGS_SQL

PEA_ELIGIBILITY_SQL = """
SELECT file_name, isin, coalesce(currency, trading_currency) AS currency,
    coalesce(upper(coalesce(currency, trading_currency)) = 'EUR', false) AS pea
FROM listings
"""

REQUIRE_ISIN_SQL = """
SELECT file_name, isin, coalesce(company, company_name, name) AS name FROM listings WHERE isin IS NOT NULL
"""

DROP_NV_SYMBOLS_SQL = """
SELECT 'intraday' AS feed, file_name, symbol, name FROM snapshots
WHERE symbol IS NOT NULL AND NOT suffix(substring(symbol, 4), 'NV')
UNION ALL
SELECT 'daily', file_name, coalesce(ticker, symbol), coalesce(company, company_name, name) FROM listings
WHERE coalesce(ticker, symbol) IS NOT NULL AND NOT suffix(coalesce(ticker, symbol), 'NV')
"""

DROP_ZERO_VOLUME_SQL = """
SELECT directory, file_name, symbol, name, last, volume FROM snapshots
WHERE volume IS NULL OR NOT volume = 0
"""

DROP_INCOMPLETE_BARS_SQL = """
SELECT * FROM daystocks WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
"""

SPLIT_SYMBOLS_SQL = """
SELECT symbol, substring(symbol, 1, 3) AS prefix, substring(symbol, 4) AS rest
FROM (SELECT DISTINCT symbol FROM snapshots WHERE symbol IS NOT NULL)
"""

CLEAN_NUMBERS_SQL = f"""
SELECT text, {_e(_FREE_NUMBER, 'text')} AS value FROM (SELECT DISTINCT last AS text FROM snapshots)
"""

CLEAN_DECIMAL_COMMA_NUMBERS_SQL = f"""
SELECT text, {_e(_COMMA_NUMBER, 'text')} AS value FROM (SELECT DISTINCT last AS text FROM snapshots)
"""

DASH_TO_NULL_SQL = f"""
WITH folded AS ({COALESCED_LISTINGS_SQL}),
texts AS (SELECT high AS text FROM folded UNION SELECT low FROM folded)
SELECT text, {_e(_STRICT_NUMBER, 'text')} AS value FROM texts WHERE text IS NOT NULL
"""

BAR_MIDPOINT_RANGE_SQL = """
SELECT date, cid, high, low, (high + low) / 2 AS mean, high - low AS std FROM daystocks
"""

# --- sources and files --------------------------------------------------------------------------

SNAPSHOT_MANIFEST_SQL = "SELECT path, directory, file_name FROM feed_files WHERE feed = 'intraday'"

SNAPSHOT_SCAN_SQL = f"""
SELECT directory, file_name, {_e(_CAPTURE_TIME, 'file_name')} AS date, symbol, name, last, volume
FROM snapshots
"""

SNAPSHOT_TIMESTAMPS_SQL = f"""
SELECT path, file_name, {_e(_CAPTURE_TIME, 'file_name')} AS date FROM feed_files WHERE feed = 'intraday'
"""

LISTING_DATES_SQL = f"""
SELECT file_name, {_e(_TRADING_DAY, 'file_name')} AS date FROM feed_files WHERE feed = 'daily'
"""

LISTING_TSV_SCAN_SQL = """
SELECT * FROM listings WHERE starts_with(file_name, 'Euronext_Equities_') AND suffix(lower(file_name), '.csv')
"""

LISTING_XLSX_SCAN_SQL = """
SELECT * FROM listings WHERE starts_with(file_name, 'Euronext_Equities_') AND suffix(lower(file_name), '.xlsx')
"""

UNION_FILES_SQL = f"SELECT * FROM listings WHERE {_LISTING_FILE}"

COALESCE_SYNONYMS_SQL = COALESCED_LISTINGS_SQL

TOLERANT_LISTING_SCAN_SQL = f"""
WITH files AS (
    SELECT file_name,
        CASE WHEN NOT ({_LISTING_FILE}) THEN 'unsupported'
             WHEN header IS NULL THEN 'unreadable' ELSE 'loaded' END AS status
    FROM feed_files WHERE feed = 'daily' AND starts_with(file_name, 'Euronext_Equities_')
),
counts AS (SELECT file_name, count(*) AS n FROM listings GROUP BY file_name)
SELECT f.file_name, f.status, CASE WHEN f.status = 'loaded' THEN coalesce(c.n, 0) ELSE 0 END AS rows
FROM files f LEFT JOIN counts c ON f.file_name = c.file_name
"""

NORMALIZE_HEADERS_SQL = """
WITH fields AS (
    SELECT file_name, unnest(generate_series(1, len(string_split(header, chr(9))))) AS position,
        unnest(string_split(header, chr(9))) AS raw
    FROM feed_files WHERE feed = 'daily' AND header IS NOT NULL
)
SELECT file_name, position::INTEGER AS position, raw,
    replace(lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS "column"
FROM fields
"""

FEED_FILE_COUNTS_SQL = """
SELECT feed, directory, count(*) AS files FROM feed_files GROUP BY feed, directory
UNION ALL
SELECT feed, NULL, count(*) FROM feed_files GROUP BY feed
"""

_ROWS_PER_PATH = (
    "SELECT '/landing/intraday/' || directory || '/' || file_name AS path, count(*) AS n "
    "FROM snapshots GROUP BY directory, file_name"
)

FILE_LIMIT_SQL = f"""
WITH first_files AS (
    SELECT path FROM feed_files WHERE feed = 'intraday' ORDER BY path LIMIT 1000
),
counts AS ({_ROWS_PER_PATH})
SELECT f.path, coalesce(c.n, 0) AS rows FROM first_files f LEFT JOIN counts c ON f.path = c.path
"""

PENDING_SNAPSHOT_FILES_SQL = f"""
WITH pending AS (
    SELECT path, directory, file_name FROM feed_files
    WHERE feed = 'intraday' AND path NOT IN (SELECT name FROM loaded_files WHERE name IS NOT NULL)
),
counts AS ({_ROWS_PER_PATH})
SELECT p.path, p.directory, p.file_name, coalesce(c.n, 0) AS rows
FROM pending p LEFT JOIN counts c ON p.path = c.path
"""

MARKET_DIMENSION_SQL = "SELECT id, name, alias, boursorama, sws, euronext FROM markets"

# --- series, windows, chart views ---------------------------------------------------------------

_ALL_RANGE = "date >= TIMESTAMP '0001-01-01 00:00:00' AND date <= TIMESTAMP '9999-12-31 00:00:00'"

SELECT_RANGE_SQL = f"SELECT * FROM stocks WHERE {_ALL_RANGE}"

TICK_SERIES_SQL = f"SELECT date, cid, value FROM stocks WHERE {_ALL_RANGE} ORDER BY date"

DAILY_CLOSE_SERIES_SQL = f"""
SELECT date, cid, close AS value, mean, std FROM daystocks WHERE {_ALL_RANGE} ORDER BY date
"""

CANDLESTICK_SERIES_SQL = f"""
SELECT date, cid, open, low, high, close, volume, mean, std FROM daystocks WHERE {_ALL_RANGE} ORDER BY date
"""

BOLLINGER_STORED_SQL = f"""
SELECT date, cid, close, mean AS centre, mean + 2 * std AS upper, mean - 2 * std AS lower
FROM daystocks WHERE {_ALL_RANGE}
"""

def _rolling(source: str, value: str, order: str, window: int = 20) -> str:
    frame = (
        f"(PARTITION BY cid ORDER BY {order} ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)"
    )
    return f"""
    SELECT *,
        CASE WHEN count({value}) OVER {frame} = {window} THEN avg({value}) OVER {frame} END AS sma,
        CASE WHEN count({value}) OVER {frame} = {window} THEN stddev_samp({value}) OVER {frame} END AS rstd
    FROM {source}"""


_TICK_ORDER = "date ASC NULLS FIRST, value ASC NULLS FIRST, volume ASC NULLS FIRST"
_BAR_ORDER = (
    "date ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST, open ASC NULLS FIRST, "
    "high ASC NULLS FIRST, low ASC NULLS FIRST"
)

MOVING_AVERAGE_SQL = f"WITH r AS ({_rolling('stocks', 'value', _TICK_ORDER)}) SELECT date, cid, value, sma FROM r"

MOVING_STDDEV_SQL = f"WITH r AS ({_rolling('stocks', 'value', _TICK_ORDER)}) SELECT date, cid, value, rstd AS std FROM r"

BOLLINGER_ROLLING_SQL = f"""
WITH kept AS (SELECT * FROM stocks WHERE {_ALL_RANGE}),
r AS ({_rolling('kept', 'value', _TICK_ORDER)})
SELECT date, cid, value, sma, rstd AS std, sma + 2 * rstd AS upper, sma - 2 * rstd AS lower FROM r
"""

BOLLINGER_CLOSE_BARS_SQL = f"""
WITH kept AS (SELECT * FROM daystocks WHERE {_ALL_RANGE}),
r AS ({_rolling('kept', 'close', _BAR_ORDER)})
SELECT date, cid, open, low, high, close, sma, sma + 2 * rstd AS upper, sma - 2 * rstd AS lower FROM r
"""

AVERAGE_DUPLICATE_TICKS_SQL = "SELECT date, cid, avg(value) AS value, count(*) AS n FROM stocks GROUP BY date, cid"

CORRELATION_MATRIX_SQL = f"""
WITH avgs AS (
    SELECT date, cid, avg(value) AS v FROM stocks WHERE {_ALL_RANGE} GROUP BY date, cid
),
present AS (SELECT * FROM avgs WHERE v IS NOT NULL),
ids AS (SELECT DISTINCT cid FROM present),
pairs AS (
    SELECT a.cid AS cid_a, b.cid AS cid_b, count(*) AS n,
        covar_samp(a.v, b.v) AS cov, stddev_samp(a.v) AS sa, stddev_samp(b.v) AS sb,
        min(a.v) AS lo_a, max(a.v) AS hi_a, min(b.v) AS lo_b, max(b.v) AS hi_b
    FROM present a JOIN present b ON a.date = b.date
    GROUP BY a.cid, b.cid
)
SELECT x.cid AS cid_a, y.cid AS cid_b, coalesce(p.n, 0) AS n,
    CASE WHEN p.n >= 2 AND p.lo_a < p.hi_a AND p.lo_b < p.hi_b THEN
        CASE WHEN x.cid = y.cid THEN 1.0 ELSE greatest(-1.0, least(1.0, p.cov / (p.sa * p.sb))) END
    END AS corr
FROM ids x CROSS JOIN ids y
LEFT JOIN pairs p ON p.cid_a = x.cid AND p.cid_b = y.cid
"""

DAILY_SUMMARY_SQL = f"""
SELECT date, cid, min(low) AS min, max(high) AS max, open AS begin, close AS "end", mean, std
FROM daystocks WHERE {_ALL_RANGE}
GROUP BY date, cid, open, close, mean, std
ORDER BY date
"""

DAILY_REPORT_SQL = f"""
WITH s AS ({DAILY_SUMMARY_SQL})
SELECT strftime(date, '%Y-%m-%d') AS date, cid, printf('%.2f', min) AS min, printf('%.2f', max) AS max,
    printf('%.2f', begin) AS begin, printf('%.2f', "end") AS "end", printf('%.2f', mean) AS mean,
    printf('%.2f', std) AS std
FROM s
"""

ZOOM_RANGE_SQL = """
SELECT date, cid, value FROM stocks
WHERE date >= TIMESTAMP '0001-01-01 00:00:00' AND date <= TIMESTAMP '9999-12-31 00:00:00'
ORDER BY date
"""

TRAILING_PERIOD_SQL = """
SELECT date, cid, value FROM stocks
WHERE date IS NOT NULL AND date >= (SELECT max(date) FROM stocks) - INTERVAL 3 MONTH
"""

CHRONOLOGICAL_ORDER_SQL = "SELECT * FROM stocks ORDER BY date ASC NULLS LAST"

COMPANY_DIRECTORY_SQL = """
SELECT id, name, symbol, name || '-' || symbol AS label FROM companies
ORDER BY name ASC NULLS LAST, id ASC NULLS LAST
"""

NAME_PREFIX_SEARCH_SQL = f"""
WITH cl AS ({_CLEAN_LISTINGS_BODY})
SELECT date, name, isin, ticker, open, close, high, low FROM cl
WHERE starts_with(name, '') ORDER BY date ASC NULLS LAST
"""

PRICE_VIEW_SQL = f"""
SELECT 'chart' AS request, DATE '0001-01-01' AS start, DATE '9999-12-31' AS "end", false AS candles, part, date, cid, other, value,
       NULL::DOUBLE AS open, NULL::DOUBLE AS high, NULL::DOUBLE AS low, NULL::DOUBLE AS close,
       NULL::DOUBLE AS centre, NULL::DOUBLE AS upper, NULL::DOUBLE AS lower
FROM (SELECT 'series' AS part, date, cid, NULL::BIGINT AS other, value FROM ({TICK_SERIES_SQL})
      UNION ALL
      SELECT 'correlation', NULL, cid_a, cid_b, corr FROM ({CORRELATION_MATRIX_SQL}))
"""

ADHOC_SQL_SQL = """
SELECT c.name, s.cid, strftime(s.date, '%Y-%m') AS month, count(*) AS ticks, avg(s.value) AS mean_value
FROM stocks s LEFT JOIN companies c ON s.cid = c.id
GROUP BY c.name, s.cid, strftime(s.date, '%Y-%m')
"""

PARAMETERIZED_SQL_SQL = """
SELECT d.date, d.cid, c.mid, d.open, d.close, d.volume
FROM daystocks d LEFT JOIN companies c ON d.cid = c.id
WHERE d.date BETWEEN TIMESTAMP '0001-01-01' AND TIMESTAMP '9999-12-31'
"""

TABLE_WRITE_SQL = "SELECT * FROM stocks UNION ALL SELECT * FROM stocks"

PARTITIONED_WRITE_SQL = "SELECT *, strftime(date, '%Y-%m') AS month FROM stocks"

FULL_LOAD_SQL = f"""
{_BOTH_CLEAN}, matched AS ({_MATCHED}),
built AS (SELECT row_number() OVER (ORDER BY {_IDENTITY_ORDER}) - 1 AS id, name, isin FROM matched),
bars AS (
    SELECT {_e(_FREE_NUMBER, 'cl.open')} AS open, {_e(_FREE_NUMBER, 'cl.close')} AS close,
        {_e(_FREE_NUMBER, 'cl.volume')} AS volume
    FROM cl LEFT JOIN built b ON cl.isin = b.isin
)
SELECT 'markets' AS "table", (SELECT count(*) FROM markets) AS rows
UNION ALL SELECT 'companies', (SELECT count(*) FROM matched)
UNION ALL SELECT 'daystocks',
    (SELECT count(*) FROM bars WHERE volume IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL)
UNION ALL SELECT 'stocks', (SELECT count(*) FROM cs JOIN built b ON cs.name = b.name)
"""

LATE_SNAPSHOT_FILES_SQL = f"""
WITH f AS (
    SELECT path, directory, file_name, {_e(_CAPTURE_TIME, 'file_name')} AS date,
        TRY_CAST(directory || '-01' AS DATE) AS folder
    FROM feed_files WHERE feed = 'intraday'
)
SELECT path, directory, file_name, date,
    ((year(folder) * 12 + month(folder)) - (year(date) * 12 + month(date)))::BIGINT AS months_late
FROM f
WHERE ((year(folder) * 12 + month(folder)) - (year(date) * 12 + month(date))) > 0
"""

COPIED_SNAPSHOT_FILES_SQL = """
SELECT file_name, count(*) AS copies, array_to_string(list_sort(list(directory)), ', ') AS folders
FROM feed_files WHERE feed = 'intraday'
GROUP BY file_name HAVING count(*) > 1
"""

UNMATCHED_NAMES_SQL = f"""
WITH cs AS ({_CLEAN_SNAPSHOTS_BODY})
SELECT name, count(*) AS rows, min(date) AS first_seen, max(date) AS last_seen
FROM cs
WHERE name IS NULL OR name NOT IN (SELECT name FROM companies WHERE name IS NOT NULL)
GROUP BY name
"""

EXTEND_COMPANIES_SQL = f"""
{_BOTH_CLEAN}, matched AS ({_MATCHED}), firsts AS ({_FIRST_MARKETS})
SELECT id, name, mid, symbol, isin, boursorama, euronext, pea, sector1, sector2, sector3 FROM companies
UNION ALL
SELECT (SELECT coalesce(max(id), -1) FROM companies) + row_number() OVER (ORDER BY {_IDENTITY_ORDER}), m.name,
    coalesce(f.mid, -1), m.symbol, m.isin, m.boursorama, m.ticker, false, '', '', ''
FROM matched m LEFT JOIN firsts f ON substring(m.boursorama, 1, 3) = f.prefix
WHERE m.name IS NOT NULL AND m.name NOT IN (SELECT name FROM companies WHERE name IS NOT NULL)
"""

INTRADAY_BARS_SQL = """
WITH prices AS (
    SELECT date, cid, avg(value) AS value FROM stocks
    WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
)
SELECT date_trunc('hour', date) + to_minutes(minute(date) // 30 * 30) AS date, cid,
    arg_min(value, prices.date) AS open, max(value) AS high, min(value) AS low,
    arg_max(value, prices.date) AS close, count(*) AS ticks
FROM prices
GROUP BY date_trunc('hour', prices.date) + to_minutes(minute(prices.date) // 30 * 30), cid
"""

# The same bars of the ticks that the snapshots give.
STREAMING_INTRADAY_BARS_SQL = f"""
WITH stocks AS ({BUILD_STOCKS_SQL}), bars AS ({INTRADAY_BARS_SQL}) SELECT * FROM bars
"""

FEED_RECONCILIATION_SQL = """
WITH s AS (
    SELECT date::DATE AS day, cid, CASE WHEN NOT isnan(value) THEN value END AS value
    FROM stocks WHERE date IS NOT NULL AND cid <> -1
), b AS (
    SELECT date::DATE AS day, cid, count(*) AS bars, min(CASE WHEN NOT isnan(low) THEN low END) AS bar_low,
        max(CASE WHEN NOT isnan(high) THEN high END) AS bar_high
    FROM daystocks WHERE date IS NOT NULL AND cid <> -1 GROUP BY ALL
)
SELECT day, cid, count(value) AS ticks, min(value) AS tick_low, max(value) AS tick_high,
    coalesce(any_value(bars), 0) AS bars, any_value(bar_low) AS bar_low, any_value(bar_high) AS bar_high,
    count(*) FILTER (WHERE value < bar_low OR value > bar_high) AS outside
FROM s FULL JOIN b USING (day, cid) GROUP BY day, cid
"""

INCREMENTAL_TICK_LOAD_SQL = f"""
WITH new_files AS (
    SELECT path FROM feed_files
    WHERE feed = 'intraday' AND path NOT IN (SELECT name FROM loaded_files WHERE name IS NOT NULL)
),
cs AS ({_CLEAN_SNAPSHOTS_BODY}
        AND '/landing/intraday/' || directory || '/' || file_name IN (SELECT path FROM new_files))
SELECT cs.date, c.id AS cid, {_e(_FREE_NUMBER, 'cs.last')} AS value, cs.volume
FROM cs JOIN companies c ON cs.name = c.name
"""

COMPANY_REFRESH_SQL = f"""
WITH extended AS ({EXTEND_COMPANIES_SQL}),
cs AS ({_CLEAN_SNAPSHOTS_BODY}
        AND '/landing/intraday/' || directory || '/' || file_name IN (SELECT name FROM loaded_files))
SELECT cs.date, c.id AS cid, {_e(_FREE_NUMBER, 'cs.last')} AS value, cs.volume
FROM cs JOIN extended c ON cs.name = c.name
WHERE c.id NOT IN (SELECT id FROM companies)
"""

MONTHLY_CORRELATION_SQL = """
WITH p AS (
    SELECT date, cid, avg(value) AS v FROM stocks
    WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY date, cid
),
j AS (
    SELECT CAST(date_trunc('month', a.date) AS DATE) AS month, a.cid AS cid_a, b.cid AS cid_b, a.v AS x, b.v AS y
    FROM p a JOIN p b ON a.date = b.date AND a.cid < b.cid
),
m AS (SELECT month, cid_a, cid_b, count(*) AS n, avg(x) AS mean_a, avg(y) AS mean_b,
             min(x) = max(x) AS flat_a, min(y) = max(y) AS flat_b FROM j GROUP BY ALL),
s AS (
    SELECT month, cid_a, cid_b, n, mean_a, mean_b,
           CASE WHEN flat_a THEN 0 ELSE sum((x - mean_a) ** 2) END AS ss_a,
           CASE WHEN flat_b THEN 0 ELSE sum((y - mean_b) ** 2) END AS ss_b,
           CASE WHEN flat_a OR flat_b THEN 0 ELSE sum((x - mean_a) * (y - mean_b)) END AS sp
    FROM j JOIN m USING (month, cid_a, cid_b) GROUP BY month, cid_a, cid_b, n, mean_a, mean_b, flat_a, flat_b
)
SELECT *, CASE WHEN n >= 2 AND ss_a > 0 AND ss_b > 0 THEN sp / sqrt(ss_a * ss_b) END AS corr FROM s
"""

TICK_CHANGE_SINCE_CLOSE_SQL = """
WITH bars AS (
    SELECT cid, date, max(close) AS close FROM daystocks
    WHERE date IS NOT NULL AND NOT isnan(close) AND cid <> -1 GROUP BY cid, date
),
days AS (
    SELECT cid, day, max(date) AS bar_date
    FROM (SELECT DISTINCT cid, date_trunc('day', date) AS day FROM stocks WHERE date IS NOT NULL) JOIN bars USING (cid)
    WHERE date < day GROUP BY cid, day
)
SELECT s.date, s.cid, s.value, d.bar_date, b.close,
       CASE WHEN b.close <> 0 AND NOT isnan(s.value) THEN s.value / b.close - 1 END AS change
FROM stocks s LEFT JOIN days d ON s.cid = d.cid AND date_trunc('day', s.date) = d.day
LEFT JOIN bars b ON d.cid = b.cid AND d.bar_date = b.date
WHERE s.date IS NOT NULL
"""
