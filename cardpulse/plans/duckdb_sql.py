"""DuckDB statements that state, independently of Spark, what each job returns.

They run over the raw exports registered as views ``card_txn``,
``card_holder``, ``card_account`` and ``mcc_source``, and serve the tests as a
second implementation of the same definitions. Ratios follow the same order
of operations as the Spark jobs, so results agree to the last few bits.
"""

from __future__ import annotations

# Feed lines with parsed purchase time and amount, current rows (latest
# version per id, datable), and the default period 2020-09 .. 2020-11.
CURRENT_ROWS_CTE = r"""
WITH trimmed AS (
  SELECT *,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS _d,
         regexp_replace(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[\p{L}\s]+$', '') AS _body
  FROM card_txn
),
signed AS (
  SELECT *,
         replace(regexp_replace(_body, '^([-+]\$?|\$[-+]?)', ''), ',', '.') AS _num,
         regexp_matches(_body, '^(-\$?|\$-)') AS _neg
  FROM trimmed
),
lines AS (
  SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state,
         zip, mcc, errors, received_at,
         CASE
           WHEN regexp_full_match(_d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(_d, '%Y-%m-%d %H:%M')
           WHEN regexp_full_match(_d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(_d, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(_d, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(_d, '%m/%d/%Y %H:%M')
         END AS ts,
         CASE WHEN regexp_full_match(_num, '\d+(\.\d{1,2})?')
              THEN CAST(CASE WHEN _neg THEN '-' ELSE '' END || _num AS DECIMAL(18,2)) END AS amt
  FROM signed
),
latest AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
),
cur AS (
  SELECT id, ts, amt, CASE WHEN amt IS NULL THEN amount END AS amount_unparsed, client_id, card_id,
         use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors, received_at,
         CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
  FROM latest WHERE ts IS NOT NULL
),
p AS (
  SELECT id, ts, amt, merchant_id, mcc, client_id, merchant_city, merchant_state, card_id,
         strftime(ts, '%Y-%m') AS ym
  FROM cur WHERE ts >= TIMESTAMP '2020-09-01 00:00:00' AND ts < TIMESTAMP '2020-12-01 00:00:00'
),
lookup AS (
  SELECT je.key AS mcc_code, je.value ->> '$' AS description
  FROM mcc_source, json_each(body) AS je
),
holders AS (
  SELECT *,
         TRY_CAST(regexp_replace(regexp_replace(per_capita_income, '^\s+|\s+$', '', 'g'), '^([-+]?)\$', '\1')
                  AS DECIMAL(18,2)) AS income
  FROM card_holder
),
classed AS (
  SELECT *,
         CASE WHEN income BETWEEN 0 AND 14999 THEN 0 WHEN income BETWEEN 15000 AND 29999 THEN 1
              WHEN income BETWEEN 30000 AND 49999 THEN 2 WHEN income BETWEEN 50000 AND 84999 THEN 3
              WHEN income BETWEEN 85000 AND 149999 THEN 4 WHEN income BETWEEN 150000 AND 499999 THEN 5
              WHEN income BETWEEN 500000 AND 99999999 THEN 6 END AS class_idx,
         CASE WHEN birth_month BETWEEN 1 AND 12 AND birth_year BETWEEN 1 AND 9999
              THEN make_date(birth_year, birth_month, 1) END AS birthdate
  FROM holders
),
cust AS (
  SELECT DISTINCT p.mcc, p.client_id FROM p
),
prof AS (
  SELECT c.mcc, c.client_id, h.income, h.class_idx, lower(h.gender) AS g, h.credit_score,
         CAST(floor(date_diff('day', h.birthdate, DATE '2020-11-01') / 365.0) AS INTEGER) AS age
  FROM cust c JOIN classed h ON h.id = c.client_id
)
"""

PCT = "CAST(({n}) * 100 AS DOUBLE) / CAST(({d}) AS DOUBLE)"


def _pct(n: str, d: str) -> str:
    return PCT.format(n=n, d=d)


WITH_CALENDAR_SQL = CURRENT_ROWS_CTE + """
SELECT id, received_at, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       strftime(ts, '%Y-%m') AS year_month
FROM (SELECT DISTINCT id, received_at, ts FROM lines)
"""

AVAILABLE_PERIODS_SQL = CURRENT_ROWS_CTE + """
SELECT year, month, count(*) AS rows FROM cur GROUP BY year, month
"""

PERIOD_SLICE_SQL = CURRENT_ROWS_CTE + """
SELECT id, ts, amt, merchant_id, mcc, client_id, merchant_city, merchant_state, card_id FROM p
"""

LOAD_MCC_LOOKUP_SQL = CURRENT_ROWS_CTE + "SELECT mcc_code, description FROM lookup"

INGEST_TRANSACTIONS_SQL = CURRENT_ROWS_CTE + "SELECT * FROM cur"

PARTITION_BY_MONTH_SQL = CURRENT_ROWS_CTE + """
SELECT year, month, count(*) AS rows, coalesce(sum(amt), 0) AS revenue, min(ts) AS first_ts, max(ts) AS last_ts
FROM cur GROUP BY year, month
"""

_KPI = """coalesce(sum(amt), 0) AS revenue, {cnt} AS txn_count,
       CAST(sum(amt) AS DOUBLE) / nullif(count(amt), 0) AS avg_ticket,
       count(DISTINCT client_id) AS buyers,
       CAST({cnt} AS DOUBLE) / count(DISTINCT client_id) AS txn_per_buyer"""

MERCHANT_KPI_TABLE_SQL = CURRENT_ROWS_CTE + f"""
SELECT mcc, merchant_id,
       CAST(row_number() OVER (PARTITION BY mcc ORDER BY revenue DESC, merchant_id) AS INTEGER) AS rank,
       revenue, txn_count, avg_ticket, buyers, txn_per_buyer
FROM (SELECT mcc, merchant_id, {_KPI.format(cnt='count(amt)')} FROM p GROUP BY mcc, merchant_id)
"""

STATE_KPI_TABLE_SQL = CURRENT_ROWS_CTE + f"""
SELECT merchant_id, merchant_state, {_KPI.format(cnt='count(amt)')}
FROM p WHERE merchant_state IS NOT NULL GROUP BY merchant_id, merchant_state
"""

SALES_SUMMARY_SQL = CURRENT_ROWS_CTE + f"""
SELECT mcc, {_KPI.format(cnt='count(*)')} FROM p GROUP BY mcc
"""

REVENUE_BY_STATE_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, merchant_state, coalesce(sum(amt), 0) AS revenue FROM p
WHERE merchant_state IS NOT NULL GROUP BY mcc, merchant_state
"""

REVENUE_BY_MERCHANT_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, merchant_id, coalesce(sum(amt), 0) AS revenue FROM p GROUP BY mcc, merchant_id
"""

MONTHLY_MERCHANT_REVENUE_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, ym AS year_month, merchant_id, coalesce(sum(amt), 0) AS revenue FROM p GROUP BY mcc, ym, merchant_id
"""

MONTHLY_REVENUE_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, ym AS year_month, coalesce(sum(amt), 0) AS revenue FROM p GROUP BY mcc, ym
"""

MONTHLY_ACTIVE_MERCHANTS_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, ym AS year_month, count(DISTINCT merchant_id) AS active_merchants FROM p GROUP BY mcc, ym
"""

_ONLINE = "upper(merchant_city) = 'ONLINE'"

ONLINE_SHARE_SQL = CURRENT_ROWS_CTE + f"""
SELECT mcc, online_revenue, revenue,
       CASE WHEN revenue > 0 THEN {_pct('online_revenue', 'revenue')} END AS online_pct
FROM (SELECT mcc, coalesce(sum(CASE WHEN {_ONLINE} THEN amt END), 0) AS online_revenue,
             coalesce(sum(amt), 0) AS revenue
      FROM p GROUP BY mcc)
"""

_GROWTH = f"""
growth AS (
  SELECT {{key}}, min(ym) AS first_month, max(ym) AS last_month,
         arg_min(revenue, ym) AS first_revenue, arg_max(revenue, ym) AS last_revenue
  FROM (SELECT {{key}}, ym, coalesce(sum(amt), 0) AS revenue FROM p GROUP BY {{key}}, ym)
  GROUP BY {{key}}
),
growth_pct AS (
  SELECT *, CASE WHEN first_revenue > 0 THEN {_pct('last_revenue - first_revenue', 'first_revenue')} END AS growth_pct
  FROM growth
)"""

REVENUE_GROWTH_SQL = CURRENT_ROWS_CTE + "," + _GROWTH.format(key="mcc") + """
SELECT mcc, first_month, last_month, first_revenue, last_revenue, growth_pct FROM growth_pct
"""

_ALL_AVG = """all_avg AS (
  SELECT CAST(coalesce(sum(amt), 0) AS DOUBLE) / count(DISTINCT client_id) AS all_avg FROM p
)"""

CONSUMER_SPEND_SHARE_SQL = CURRENT_ROWS_CTE + "," + _ALL_AVG + """
SELECT mcc, industry_avg, all_avg, 100.0 * industry_avg / nullif(all_avg, 0) AS spend_share_pct
FROM (SELECT mcc, CAST(coalesce(sum(amt), 0) AS DOUBLE) / count(DISTINCT client_id) AS industry_avg
      FROM p GROUP BY mcc), all_avg
"""

CUSTOMER_VALUE_SQL = CURRENT_ROWS_CTE + """
SELECT merchant_id, count(DISTINCT client_id) AS buyers,
       CAST(coalesce(sum(amt), 0) AS DOUBLE) / count(DISTINCT client_id) AS customer_value
FROM p GROUP BY merchant_id
"""

AMOUNT_BANDS_SQL = CURRENT_ROWS_CTE + """
SELECT merchant_id, band, txn_count FROM (
  SELECT merchant_id,
         count(*) FILTER (WHERE amt < 50) AS lt_50,
         count(*) FILTER (WHERE amt >= 50 AND amt <= 200) AS "50_200",
         count(*) FILTER (WHERE amt > 200) AS gt_200
  FROM p GROUP BY merchant_id
) UNPIVOT (txn_count FOR band IN (lt_50, "50_200", gt_200))
"""

_RBM = "(SELECT mcc, merchant_id, coalesce(sum(amt), 0) AS revenue FROM p GROUP BY mcc, merchant_id)"

TOP_MERCHANTS_SQL = CURRENT_ROWS_CTE + f"""
SELECT mcc, rank, merchant_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY mcc ORDER BY revenue DESC, merchant_id) AS INTEGER) AS rank FROM {_RBM}
) WHERE rank <= 5
"""

BOTTOM_MERCHANTS_SQL = CURRENT_ROWS_CTE + f"""
SELECT mcc, rank, merchant_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY mcc ORDER BY revenue ASC, merchant_id) AS INTEGER) AS rank FROM {_RBM}
) WHERE rank <= 5
"""

TOP_STATES_SQL = CURRENT_ROWS_CTE + """
SELECT merchant_id, rank, merchant_state, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY revenue DESC, merchant_state) AS INTEGER) AS rank
  FROM (SELECT merchant_id, merchant_state, coalesce(sum(amt), 0) AS revenue FROM p
        WHERE merchant_state IS NOT NULL GROUP BY merchant_id, merchant_state)
) WHERE rank <= 10
"""

INDUSTRY_DIRECTORY_SQL = CURRENT_ROWS_CTE + """
SELECT coalesce(l.mcc_code, s.code) AS mcc_code, l.description, l.mcc_code IS NOT NULL AS in_lookup,
       coalesce(s.n, 0) AS txn_count
FROM lookup l FULL OUTER JOIN (SELECT CAST(mcc AS VARCHAR) AS code, count(*) AS n FROM cur GROUP BY mcc) s
  ON l.mcc_code = s.code
"""

WITH_INDUSTRY_NAME_SQL = CURRENT_ROWS_CTE + """
SELECT p.id, p.ts, p.amt, p.merchant_id, p.mcc, p.client_id, p.merchant_city, p.merchant_state, p.card_id,
       coalesce(l.description, 'Unknown') AS description
FROM p LEFT JOIN lookup l ON l.mcc_code = CAST(p.mcc AS VARCHAR)
"""

_P_COLS = "id, ts, amt, merchant_id, mcc, client_id, merchant_city, merchant_state, card_id"

MERCHANT_TRANSACTIONS_SQL = CURRENT_ROWS_CTE + f"SELECT {_P_COLS} FROM p WHERE merchant_id = 61407"
INDUSTRY_TRANSACTIONS_SQL = CURRENT_ROWS_CTE + f"SELECT {_P_COLS} FROM p WHERE mcc = 5411"
ONLINE_TRANSACTIONS_SQL = CURRENT_ROWS_CTE + f"SELECT {_P_COLS} FROM p WHERE {_ONLINE}"

MERCHANT_DIRECTORY_SQL = CURRENT_ROWS_CTE + """
SELECT merchant_id, count(*) AS txn_count, min(ts) AS first_ts, max(ts) AS last_ts FROM cur GROUP BY merchant_id
"""

MERCHANT_LOCATIONS_SQL = CURRENT_ROWS_CTE + """
SELECT merchant_id, merchant_city, merchant_state, count(*) OVER (PARTITION BY merchant_id) AS n_locations
FROM (SELECT DISTINCT merchant_id, merchant_city, merchant_state FROM p)
"""

_MI = """
mi AS (
  SELECT m.merchant_id, m.mcc, coalesce(l.description, 'Unknown') AS description
  FROM (SELECT merchant_id, arg_min(mcc, (-(year(ts) * 12 + month(ts)), ts, mcc)) AS mcc FROM p GROUP BY merchant_id) m
  LEFT JOIN lookup l ON l.mcc_code = CAST(m.mcc AS VARCHAR)
),
ms AS (
  SELECT mi.merchant_id, mi.mcc, r.revenue, coalesce(i.industry_revenue, 0) AS industry_revenue
  FROM mi
  JOIN (SELECT merchant_id, coalesce(sum(amt), 0) AS revenue FROM p GROUP BY merchant_id) r USING (merchant_id)
  LEFT JOIN (SELECT mcc, coalesce(sum(amt), 0) AS industry_revenue FROM p GROUP BY mcc) i USING (mcc)
)"""

MERCHANT_INDUSTRY_SQL = CURRENT_ROWS_CTE + "," + _MI + "\nSELECT merchant_id, mcc, description FROM mi"

MARKET_SHARE_SQL = CURRENT_ROWS_CTE + "," + _MI + f"""
SELECT merchant_id, mcc, revenue, industry_revenue,
       CASE WHEN industry_revenue > 0 THEN {_pct('revenue', 'industry_revenue')} END AS share_pct
FROM ms
"""

MARKET_SHARE_SLICES_SQL = CURRENT_ROWS_CTE + "," + _MI + f"""
SELECT merchant_id, slice, value,
       CASE WHEN revenue >= 0 AND industry_revenue >= 0 AND revenue + industry_revenue > 0
            THEN {_pct('value', 'revenue + industry_revenue')} END AS slice_pct
FROM (SELECT merchant_id, 'merchant' AS slice, revenue AS value, revenue, industry_revenue FROM ms
      UNION ALL
      SELECT merchant_id, 'industry', industry_revenue, revenue, industry_revenue FROM ms)
"""

PEER_TRANSACTIONS_SQL = CURRENT_ROWS_CTE + "," + _MI + f"""
SELECT {_P_COLS} FROM p WHERE mcc IN (SELECT mcc FROM mi WHERE merchant_id = 20011)
"""

INDUSTRY_CUSTOMERS_SQL = CURRENT_ROWS_CTE + """
SELECT c.mcc, c.client_id, h.birth_year, h.birth_month, h.gender, h.per_capita_income, h.credit_score
FROM cust c JOIN card_holder h ON h.id = c.client_id
"""

WITH_AGE_SQL = CURRENT_ROWS_CTE + """
SELECT id, birthdate, CAST(floor(date_diff('day', birthdate, DATE '2020-11-01') / 365.0) AS INTEGER) AS age
FROM classed WHERE birthdate IS NOT NULL
"""

_LABELS = """CASE class_idx WHEN 0 THEN 'Extreme poverty' WHEN 1 THEN 'Lower' WHEN 2 THEN 'Lower middle'
  WHEN 3 THEN 'Middle' WHEN 4 THEN 'Upper middle' WHEN 5 THEN 'Upper' WHEN 6 THEN 'Elite' END"""

WITH_INCOME_CLASS_SQL = CURRENT_ROWS_CTE + f"""
SELECT id, income, class_idx, {_LABELS} AS label FROM classed
"""

AVG_AGE_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, count(age) AS aged, trunc(CAST(sum(age) AS DOUBLE) / count(age) * 100.0) / 100.0 AS avg_age
FROM prof WHERE age IS NOT NULL GROUP BY mcc
"""

AGE_HISTOGRAM_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, bin_start, bin_start + 5 AS bin_end, count(*) AS customers
FROM (SELECT mcc, CAST(floor(age / 5.0) * 5 AS INTEGER) AS bin_start FROM prof WHERE age IS NOT NULL)
GROUP BY mcc, bin_start
"""

AVG_INCOME_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, count(*) AS customers,
       trunc(CAST(sum(income) AS DOUBLE) / nullif(count(income), 0) * 100.0) / 100.0 AS avg_income
FROM prof GROUP BY mcc
"""

INCOME_DISTRIBUTION_SQL = CURRENT_ROWS_CTE + f"""
SELECT m.mcc, k.class_idx, {_LABELS.replace('class_idx', 'k.class_idx')} AS label,
       coalesce(c.n, 0) AS customers,
       CAST(coalesce(c.n, 0) * 100 AS DOUBLE) / CAST(nullif(t.total, 0) AS DOUBLE) AS pct
FROM (SELECT DISTINCT mcc FROM prof) m
CROSS JOIN (SELECT CAST(range AS INTEGER) AS class_idx FROM range(7)) k
LEFT JOIN (SELECT mcc, class_idx, count(*) AS n FROM prof GROUP BY mcc, class_idx) c
  ON c.mcc = m.mcc AND c.class_idx = k.class_idx
JOIN (SELECT mcc, count(class_idx) AS total FROM prof GROUP BY mcc) t ON t.mcc = m.mcc
"""

GENDER_SPLIT_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, gender, customers,
       CAST(customers * 100 AS DOUBLE) / CAST(nullif(f + m, 0) AS DOUBLE) AS pct
FROM (
  SELECT mcc, count(*) FILTER (WHERE g = 'female') AS f, count(*) FILTER (WHERE g = 'male') AS m FROM prof GROUP BY mcc
) CROSS JOIN LATERAL (SELECT 'female' AS gender, f AS customers UNION ALL SELECT 'male', m)
"""

AVG_CREDIT_SCORE_SQL = CURRENT_ROWS_CTE + """
SELECT mcc, scored, s AS avg_credit_score,
       CASE WHEN s IS NULL OR s < 300 OR s > 850 THEN NULL WHEN s < 580 THEN 0 WHEN s < 670 THEN 1
            WHEN s < 740 THEN 2 WHEN s < 800 THEN 3 ELSE 4 END AS band
FROM (SELECT mcc, count(credit_score) AS scored,
             trunc(CAST(sum(credit_score) AS DOUBLE) / nullif(count(credit_score), 0) * 100.0) / 100.0 AS s
      FROM prof GROUP BY mcc)
"""

_SPEND_MEAN = "CAST(sum(spend * (27720 // months)) AS DOUBLE) / (27720.0 * count(*))"

AVG_MONTHLY_SPEND_SQL = CURRENT_ROWS_CTE + f"""
SELECT mcc, count(*) AS buyers, trunc({_SPEND_MEAN} * 100.0) / 100.0 AS avg_monthly_spend
FROM (SELECT mcc, client_id, coalesce(sum(amt), 0) AS spend, count(DISTINCT ym) AS months FROM p GROUP BY mcc, client_id)
GROUP BY mcc
"""

WITH_CARDS_SQL = CURRENT_ROWS_CTE + f"""
SELECT p.id, p.ts, p.amt, p.merchant_id, p.mcc, p.client_id, p.merchant_city, p.merchant_state, p.card_id,
       c.card_brand, c.card_type
FROM p LEFT JOIN card_account c ON c.id = p.card_id
"""

COHORT_TRANSACTIONS_SQL = CURRENT_ROWS_CTE + f"""
SELECT {_P_COLS} FROM p WHERE client_id IN (SELECT client_id FROM p WHERE mcc = 5411)
"""

_WALLET = f"""
cm AS (
  SELECT s.client_id, s.mcc, s.spend, m.months
  FROM (SELECT client_id, mcc, coalesce(sum(amt), 0) AS spend FROM p GROUP BY client_id, mcc) s
  JOIN (SELECT client_id, count(DISTINCT ym) AS months FROM p GROUP BY client_id) m USING (client_id)
)"""

WALLET_BY_INDUSTRY_SQL = CURRENT_ROWS_CTE + "," + _WALLET + f"""
, w AS (
  SELECT mcc, count(*) AS buyers, {_SPEND_MEAN} AS monthly_avg
  FROM cm WHERE client_id IN (SELECT client_id FROM cm WHERE mcc = 5411) GROUP BY mcc
)
SELECT w.mcc, coalesce(l.description, 'Unknown') AS description, buyers, monthly_avg,
       100.0 * monthly_avg / sum(monthly_avg) OVER () AS pct
FROM w LEFT JOIN lookup l ON l.mcc_code = CAST(w.mcc AS VARCHAR)
"""

ALL_INDUSTRY_WALLET_SQL = CURRENT_ROWS_CTE + "," + _WALLET + f"""
, w AS (
  SELECT b.mcc AS base_mcc, cm.mcc, count(*) AS buyers,
         CAST(sum(cm.spend * (27720 // cm.months)) AS DOUBLE) / (27720.0 * count(*)) AS monthly_avg
  FROM cm JOIN (SELECT client_id, mcc FROM cm) b USING (client_id)
  GROUP BY b.mcc, cm.mcc
)
SELECT base_mcc, w.mcc, coalesce(l.description, 'Unknown') AS description, buyers, monthly_avg,
       100.0 * monthly_avg / sum(monthly_avg) OVER (PARTITION BY base_mcc) AS pct
FROM w LEFT JOIN lookup l ON l.mcc_code = CAST(w.mcc AS VARCHAR)
"""

WALLET_TOP_AND_OTHER_SQL = CURRENT_ROWS_CTE + "," + _WALLET + f"""
, w AS (
  SELECT mcc, {_SPEND_MEAN} AS monthly_avg
  FROM cm WHERE client_id IN (SELECT client_id FROM cm WHERE mcc = 5411) GROUP BY mcc
),
wp AS (
  SELECT w.mcc, coalesce(l.description, 'Unknown') AS description, monthly_avg,
         100.0 * monthly_avg / sum(monthly_avg) OVER () AS pct
  FROM w LEFT JOIN lookup l ON l.mcc_code = CAST(w.mcc AS VARCHAR)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY monthly_avg DESC, mcc) AS INTEGER) AS position FROM wp WHERE mcc <> 5411
)
SELECT 0 AS position, mcc, description, monthly_avg, pct FROM wp WHERE mcc = 5411
UNION ALL
SELECT position, mcc, description, monthly_avg, pct FROM ranked WHERE position <= 4
UNION ALL
SELECT 5, NULL, 'Other', s, sp FROM (SELECT sum(monthly_avg) AS s, sum(pct) AS sp FROM ranked WHERE position > 4) WHERE s > 0
"""

MERCHANT_PROFILE_SQL = CURRENT_ROWS_CTE + "," + _MI + f"""
SELECT ms.merchant_id, mi.description, ms.revenue,
       CASE WHEN ms.industry_revenue > 0 THEN {_pct('ms.revenue', 'ms.industry_revenue')} END AS share_pct,
       x.row_count,
       CASE WHEN ms.revenue > 0 THEN {_pct('x.online', 'ms.revenue')} END AS online_pct,
       x.n_locations, '2020-09' AS period_start, '2020-11' AS period_end
FROM ms JOIN mi USING (merchant_id)
JOIN (SELECT merchant_id, count(*) AS row_count,
             coalesce(sum(CASE WHEN {_ONLINE} THEN amt END), 0) AS online,
             count(DISTINCT (merchant_city, merchant_state)) AS n_locations
      FROM p GROUP BY merchant_id) x USING (merchant_id)
"""

INDUSTRY_KPIS_SQL = CURRENT_ROWS_CTE + "," + _GROWTH.format(key="mcc") + "," + _ALL_AVG + f"""
SELECT k.mcc, revenue, avg_ticket, txn_per_buyer, buyers, g.growth_pct,
       100.0 * (CAST(revenue AS DOUBLE) / buyers) / nullif(all_avg, 0) AS spend_share_pct,
       CASE WHEN revenue > 0 THEN {_pct('online', 'revenue')} END AS online_pct,
       '2020-09' AS period_start, '2020-11' AS period_end
FROM (SELECT mcc, {_KPI.format(cnt='count(*)')}, coalesce(sum(CASE WHEN {_ONLINE} THEN amt END), 0) AS online
      FROM p GROUP BY mcc) k
LEFT JOIN growth_pct g USING (mcc), all_avg
"""

MERCHANT_KPIS_SQL = CURRENT_ROWS_CTE + "," + _GROWTH.format(key="merchant_id") + "," + _ALL_AVG + f"""
SELECT k.merchant_id, revenue, txn_count, avg_ticket, buyers, txn_per_buyer, g.growth_pct,
       100.0 * (CAST(revenue AS DOUBLE) / buyers) / nullif(all_avg, 0) AS spend_share_pct,
       CAST(revenue AS DOUBLE) / buyers AS customer_value,
       '2020-09' AS period_start, '2020-11' AS period_end
FROM (SELECT merchant_id, {_KPI.format(cnt='count(*)')} FROM p GROUP BY merchant_id) k
LEFT JOIN growth_pct g USING (merchant_id), all_avg
"""

MERCHANT_GROWTH_LEADERS_SQL = CURRENT_ROWS_CTE + "," + _MI + "," + _GROWTH.format(key="merchant_id") + """
SELECT mcc, rank, merchant_id, revenue, growth_pct FROM (
  SELECT mi.mcc, mi.merchant_id, ms.revenue, g.growth_pct,
         CAST(row_number() OVER (PARTITION BY mi.mcc ORDER BY g.growth_pct DESC, mi.merchant_id) AS INTEGER) AS rank
  FROM mi JOIN ms USING (merchant_id) JOIN growth_pct g USING (merchant_id)
  WHERE g.growth_pct IS NOT NULL
) WHERE rank <= 10
"""

FEED_QUALITY_REPORT_SQL = CURRENT_ROWS_CTE + """
, dl AS (
  SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc,
         errors, received_at, ts, amt, strftime(ts, '%Y-%m') AS ym, count(*) AS k
  FROM lines GROUP BY ALL
)
SELECT a.ym AS year_month, a.lines, a.repeat_lines, coalesce(v.n, 0) AS versioned_ids,
       a.late_lines, a.bad_amount, a.null_amount
FROM (SELECT ym, sum(k) AS lines, sum(k - 1) AS repeat_lines,
             sum(CASE WHEN received_at > ts + INTERVAL 24 HOURS THEN k ELSE 0 END) AS late_lines,
             sum(CASE WHEN amount IS NOT NULL AND amt IS NULL THEN k ELSE 0 END) AS bad_amount,
             sum(CASE WHEN amount IS NULL THEN k ELSE 0 END) AS null_amount
      FROM dl GROUP BY ym) a
LEFT JOIN (SELECT ym, count(*) AS n FROM (SELECT ym, id FROM dl GROUP BY ym, id HAVING count(*) >= 2) GROUP BY ym) v
  ON a.ym IS NOT DISTINCT FROM v.ym
"""

HOLDER_EXPORT_QUALITY_SQL = CURRENT_ROWS_CTE + """
SELECT check_name, bad_rows, total_rows FROM (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE birth_year IS NULL OR birth_month IS NULL OR birth_month NOT BETWEEN 1 AND 12) AS birth_date,
         count(*) FILTER (WHERE income IS NULL) AS income,
         count(*) FILTER (WHERE income IS NOT NULL AND class_idx IS NULL) AS income_class,
         count(*) FILTER (WHERE lower(gender) IS NULL OR lower(gender) NOT IN ('female', 'male')) AS gender,
         count(*) FILTER (WHERE credit_score IS NULL OR credit_score NOT BETWEEN 300 AND 850) AS credit_score
  FROM classed
) UNPIVOT (bad_rows FOR check_name IN (birth_date, income, income_class, gender, credit_score))
"""

ORPHAN_REFERENCE_REPORT_SQL = CURRENT_ROWS_CTE + """
, t AS (
  SELECT cur.client_id, cur.card_id, h.id AS holder, c.id AS card, c.client_id AS owner
  FROM cur LEFT JOIN card_holder h ON h.id = cur.client_id LEFT JOIN card_account c ON c.id = cur.card_id
)
SELECT 'txn_client' AS check_name, count(*) FILTER (WHERE holder IS NULL) AS bad_rows,
       count(DISTINCT client_id) FILTER (WHERE holder IS NULL) AS distinct_keys, count(*) AS total_rows FROM t
UNION ALL
SELECT 'txn_card', count(*) FILTER (WHERE card IS NULL), count(DISTINCT card_id) FILTER (WHERE card IS NULL), count(*) FROM t
UNION ALL
SELECT 'txn_card_owner', count(*) FILTER (WHERE card IS NOT NULL AND owner IS DISTINCT FROM client_id),
       count(DISTINCT card_id) FILTER (WHERE card IS NOT NULL AND owner IS DISTINCT FROM client_id), count(*) FROM t
UNION ALL
SELECT 'card_client', count(*) FILTER (WHERE h.id IS NULL), count(DISTINCT c.client_id) FILTER (WHERE h.id IS NULL), count(*)
FROM card_account c LEFT JOIN card_holder h ON h.id = c.client_id
"""

# Live feed: counted lines arrive at most 30 days after purchase; per id the
# latest counted line wins.
_COUNTED = """
, counted AS (
  SELECT * FROM lines
  WHERE ts IS NOT NULL AND received_at <= ts + INTERVAL 30 DAYS
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)"""

STREAM_INGEST_TRANSACTIONS_SQL = INGEST_TRANSACTIONS_SQL

STREAM_MONTHLY_MERCHANT_REVENUE_SQL = CURRENT_ROWS_CTE + _COUNTED + """
SELECT merchant_id, strftime(ts, '%Y-%m') AS year_month, coalesce(sum(amt), 0) AS revenue, count(*) AS txn_count
FROM counted GROUP BY ALL
"""

STREAM_DAILY_INDUSTRY_REVENUE_SQL = CURRENT_ROWS_CTE + _COUNTED + f"""
SELECT CAST(ts AS DATE) AS day, mcc, coalesce(sum(amt), 0) AS revenue, count(*) AS txn_count,
       count(*) FILTER (WHERE {_ONLINE}) AS online_count
FROM counted GROUP BY ALL
"""

STREAM_LATE_LINES_SQL = CURRENT_ROWS_CTE + """
SELECT DISTINCT id, received_at, ts,
       CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 86400000000.0) AS INTEGER) AS late_days,
       merchant_id, amount
FROM lines WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 30 DAYS
"""

APPROX_DISTINCT_BUYERS_KEYS_SQL = CURRENT_ROWS_CTE + """
SELECT merchant_id, strftime(ts, '%Y-%m') AS year_month, count(DISTINCT client_id) AS buyers, count(*) AS txn_count
FROM cur GROUP BY ALL
"""

CLOSEST_COMPETITORS_SQL = CURRENT_ROWS_CTE + """,
visits AS (SELECT DISTINCT mcc, merchant_id, client_id FROM cur),
sizes AS (SELECT mcc, merchant_id, count(*) AS buyers FROM visits GROUP BY ALL),
pairs AS (
  SELECT a.mcc, a.merchant_id, b.merchant_id AS competitor_id, count(*) AS shared
  FROM visits a JOIN visits b ON a.mcc = b.mcc AND a.client_id = b.client_id AND a.merchant_id <> b.merchant_id
  GROUP BY ALL
),
scored AS (
  SELECT p.*, x.buyers, y.buyers AS competitor_buyers,
         CAST(shared AS DOUBLE) / CAST(x.buyers + y.buyers - shared AS DOUBLE) AS overlap
  FROM pairs p JOIN sizes x ON x.mcc = p.mcc AND x.merchant_id = p.merchant_id
       JOIN sizes y ON y.mcc = p.mcc AND y.merchant_id = p.competitor_id
)
SELECT mcc, merchant_id,
       CAST(row_number() OVER (PARTITION BY mcc, merchant_id ORDER BY overlap DESC, shared DESC, competitor_id) AS INTEGER) AS rank,
       competitor_id, shared, buyers, competitor_buyers, overlap
FROM scored QUALIFY rank <= 10
"""

SALES_CUBE_SQL = CURRENT_ROWS_CTE + """,
rows AS (
  SELECT strftime(ts, '%Y-%m') AS year_month, mcc, merchant_state, amt, client_id, merchant_id,
         CASE WHEN upper(merchant_city) = 'ONLINE' THEN amt END AS online
  FROM cur
)
SELECT year_month, mcc, merchant_state, CAST(coalesce(sum(amt), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(online), 0) AS DECIMAL(28,2)) AS online_revenue, count(*) AS txn_count,
       count(DISTINCT client_id) AS buyers, count(DISTINCT merchant_id) AS merchants
FROM rows GROUP BY CUBE (year_month, mcc, merchant_state)
HAVING count(*) > 0 AND (grouping(merchant_state) = 1 OR merchant_state IS NOT NULL)
"""

COHORT_LIFETIME_VALUE_SQL = CURRENT_ROWS_CTE + """,
months AS (
  SELECT mcc, client_id, CAST(date_trunc('month', ts) AS DATE) AS m, sum(amt) AS spent FROM cur GROUP BY ALL
),
joined AS (SELECT *, min(m) OVER (PARTITION BY mcc, client_id) AS first_m FROM months),
sizes AS (SELECT mcc, first_m, count(DISTINCT client_id) AS cohort_size FROM joined GROUP BY ALL),
ages AS (
  SELECT mcc, first_m, date_diff('month', first_m, m) AS age, count(DISTINCT client_id) AS active, coalesce(sum(spent), 0) AS revenue
  FROM joined GROUP BY ALL
)
SELECT a.mcc, strftime(a.first_m, '%Y-%m') AS cohort, CAST(a.age AS INTEGER) AS age_months, s.cohort_size, a.active AS active_buyers,
       CAST(a.active * 100 AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retained_pct, CAST(a.revenue AS DECIMAL(28,2)) AS revenue,
       CAST((SELECT sum(b.revenue) FROM ages b WHERE b.mcc = a.mcc AND b.first_m = a.first_m AND b.age <= a.age) AS DOUBLE)
         / CAST(s.cohort_size AS DOUBLE) AS lifetime_value
FROM ages a JOIN sizes s ON s.mcc = a.mcc AND s.first_m = a.first_m
"""


def _shares_of(name: str, start: str, end: str) -> str:
    return f"""{name} AS (SELECT * FROM cur WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}'),
{name}_industry AS (
  SELECT merchant_id, mcc FROM {name}
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY date_trunc('month', ts) DESC, ts, mcc) = 1
),
{name}_share AS (
  SELECT i.merchant_id, i.mcc, r.revenue,
         CASE WHEN t.total > 0 THEN CAST(r.revenue * 100 AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share_pct
  FROM {name}_industry i
  JOIN (SELECT merchant_id, coalesce(sum(amt), 0) AS revenue FROM {name} GROUP BY ALL) r USING (merchant_id)
  JOIN (SELECT mcc, coalesce(sum(amt), 0) AS total FROM {name} GROUP BY ALL) t USING (mcc)
)"""


MARKET_SHARE_SHIFT_SQL = (
    CURRENT_ROWS_CTE
    + ",\n"
    + _shares_of("n", "2020-09-01", "2020-12-01")
    + ",\n"
    + _shares_of("b", "2019-09-01", "2019-12-01")
    + """,
moves AS (
  SELECT merchant_id, count(*) FILTER (in_n AND in_b) AS kept, count(*) FILTER (in_n AND NOT in_b) AS new, count(*) FILTER (NOT in_n AND in_b) AS lost
  FROM (
    SELECT merchant_id, client_id, bool_or(w = 'n') AS in_n, bool_or(w = 'b') AS in_b
    FROM (SELECT merchant_id, client_id, 'n' AS w FROM n UNION ALL SELECT merchant_id, client_id, 'b' FROM b) GROUP BY ALL
  ) GROUP BY ALL
)
SELECT merchant_id, x.mcc, y.mcc AS prev_mcc, CAST(coalesce(x.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(y.revenue, 0) AS DECIMAL(28,2)) AS prev_revenue, x.share_pct, y.share_pct AS prev_share_pct,
       kept AS kept_buyers, new AS new_buyers, lost AS lost_buyers
FROM n_share x FULL JOIN b_share y USING (merchant_id) JOIN moves USING (merchant_id)
"""
)

FAILED_PAYMENT_LOSSES_SQL = CURRENT_ROWS_CTE + r""",
paying AS (SELECT * FROM cur WHERE amt IS NULL OR amt >= 0),
failed AS (
  SELECT DISTINCT id, ts, merchant_id, client_id, amt, regexp_replace(part, '^\s+|\s+$', '', 'g') AS reason
  FROM (SELECT *, unnest(string_split(errors, ',')) AS part FROM paying)
  WHERE regexp_replace(part, '^\s+|\s+$', '', 'g') <> ''
),
good AS (SELECT * FROM paying WHERE id NOT IN (SELECT id FROM failed)),
buyers AS (
  SELECT merchant_id, reason, client_id, max(ts) AS last, count(*) AS n, sum(amt) AS amt FROM failed GROUP BY ALL
),
judged AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM good g WHERE g.merchant_id = b.merchant_id AND g.client_id = b.client_id AND g.ts > b.last) AS lost,
         (SELECT sum(g.amt) FROM good g WHERE g.merchant_id = b.merchant_id AND g.client_id = b.client_id) AS paid
  FROM buyers b
)
SELECT merchant_id, reason, CAST(sum(n) AS BIGINT) AS failures, CAST(coalesce(sum(amt), 0) AS DECIMAL(28,2)) AS failed_amount, count(*) AS buyers,
       count(*) FILTER (lost) AS lost_buyers, CAST(coalesce(sum(paid) FILTER (lost), 0) AS DECIMAL(28,2)) AS lost_buyer_revenue
FROM judged GROUP BY ALL
"""

STATEMENTS = {
    "with_calendar": WITH_CALENDAR_SQL,
    "available_periods": AVAILABLE_PERIODS_SQL,
    "period_slice": PERIOD_SLICE_SQL,
    "load_mcc_lookup": LOAD_MCC_LOOKUP_SQL,
    "ingest_transactions": INGEST_TRANSACTIONS_SQL,
    "partition_by_month": PARTITION_BY_MONTH_SQL,
    "merchant_kpi_table": MERCHANT_KPI_TABLE_SQL,
    "state_kpi_table": STATE_KPI_TABLE_SQL,
    "sales_summary": SALES_SUMMARY_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "revenue_by_merchant": REVENUE_BY_MERCHANT_SQL,
    "monthly_merchant_revenue": MONTHLY_MERCHANT_REVENUE_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "monthly_active_merchants": MONTHLY_ACTIVE_MERCHANTS_SQL,
    "online_share": ONLINE_SHARE_SQL,
    "revenue_growth": REVENUE_GROWTH_SQL,
    "consumer_spend_share": CONSUMER_SPEND_SHARE_SQL,
    "customer_value": CUSTOMER_VALUE_SQL,
    "amount_bands": AMOUNT_BANDS_SQL,
    "top_merchants": TOP_MERCHANTS_SQL,
    "bottom_merchants": BOTTOM_MERCHANTS_SQL,
    "top_states": TOP_STATES_SQL,
    "industry_directory": INDUSTRY_DIRECTORY_SQL,
    "with_industry_name": WITH_INDUSTRY_NAME_SQL,
    "merchant_transactions": MERCHANT_TRANSACTIONS_SQL,
    "industry_transactions": INDUSTRY_TRANSACTIONS_SQL,
    "online_transactions": ONLINE_TRANSACTIONS_SQL,
    "merchant_directory": MERCHANT_DIRECTORY_SQL,
    "merchant_locations": MERCHANT_LOCATIONS_SQL,
    "merchant_industry": MERCHANT_INDUSTRY_SQL,
    "market_share": MARKET_SHARE_SQL,
    "market_share_slices": MARKET_SHARE_SLICES_SQL,
    "peer_transactions": PEER_TRANSACTIONS_SQL,
    "industry_customers": INDUSTRY_CUSTOMERS_SQL,
    "with_age": WITH_AGE_SQL,
    "with_income_class": WITH_INCOME_CLASS_SQL,
    "avg_age": AVG_AGE_SQL,
    "age_histogram": AGE_HISTOGRAM_SQL,
    "avg_income": AVG_INCOME_SQL,
    "income_distribution": INCOME_DISTRIBUTION_SQL,
    "gender_split": GENDER_SPLIT_SQL,
    "avg_credit_score": AVG_CREDIT_SCORE_SQL,
    "avg_monthly_spend": AVG_MONTHLY_SPEND_SQL,
    "with_cards": WITH_CARDS_SQL,
    "cohort_transactions": COHORT_TRANSACTIONS_SQL,
    "wallet_by_industry": WALLET_BY_INDUSTRY_SQL,
    "all_industry_wallet": ALL_INDUSTRY_WALLET_SQL,
    "wallet_top_and_other": WALLET_TOP_AND_OTHER_SQL,
    "merchant_profile": MERCHANT_PROFILE_SQL,
    "industry_kpis": INDUSTRY_KPIS_SQL,
    "merchant_kpis": MERCHANT_KPIS_SQL,
    "merchant_growth_leaders": MERCHANT_GROWTH_LEADERS_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "holder_export_quality": HOLDER_EXPORT_QUALITY_SQL,
    "orphan_reference_report": ORPHAN_REFERENCE_REPORT_SQL,
    "stream_ingest_transactions": STREAM_INGEST_TRANSACTIONS_SQL,
    "stream_monthly_merchant_revenue": STREAM_MONTHLY_MERCHANT_REVENUE_SQL,
    "stream_daily_industry_revenue": STREAM_DAILY_INDUSTRY_REVENUE_SQL,
    "stream_late_lines": STREAM_LATE_LINES_SQL,
    "closest_competitors": CLOSEST_COMPETITORS_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "cohort_lifetime_value": COHORT_LIFETIME_VALUE_SQL,
    "market_share_shift": MARKET_SHARE_SHIFT_SQL,
    "failed_payment_losses": FAILED_PAYMENT_LOSSES_SQL,
}
