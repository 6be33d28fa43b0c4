"""Reference SQL (DuckDB dialect) stating what each report returns, over the stored tables.

Each constant is a complete query over views named after the tables
(``settlement_feed``, ``merchant_keys``, ``acquirer_keys``, ``category_keys``).
The tests run them in DuckDB and compare with the Spark jobs. The shared CTEs
below restate the cleaning and load rules in plain SQL: trim spaces only, drop
copies, type ids with a digit pattern, reject by the first broken rule, number
dimension members in code-point order.

Money leaves every query as DECIMAL(28,2) or DECIMAL(18,2), and ratios are
computed from whole cents, so both engines produce identical values.
"""

BUSINESS = (
    "interchange_id, reporting_date, card_number, acquirer_network_group, merchant, "
    "usage_type, product_type, settlement_amount, interchange_revenue, transaction_count"
)

# Trimmed feed (outer U+0020 only), all twelve columns.
TRIMMED_CTE = """
trimmed AS (
  SELECT trim(interchange_id, ' ') AS interchange_id, reporting_date,
         trim(card_number, ' ') AS card_number,
         trim(acquirer_network_group, ' ') AS acquirer_network_group,
         trim(merchant, ' ') AS merchant, trim(usage_type, ' ') AS usage_type,
         trim(product_type, ' ') AS product_type, settlement_amount, interchange_revenue,
         transaction_count, batch_id, received_at
  FROM settlement_feed
)"""

TYPED_ID = (
    "CASE WHEN regexp_full_match(interchange_id, '[+-]?[0-9]+') "
    "THEN try_cast(interchange_id AS BIGINT) END"
)

TOO_LONG = (
    "(coalesce(length(card_number) > 50, false) OR coalesce(length(merchant) > 255, false) "
    "OR coalesce(length(acquirer_network_group) > 100, false) "
    "OR coalesce(length(usage_type) > 100, false) OR coalesce(length(product_type) > 100, false))"
)

# Distinct trimmed rows, typed, labelled by the non-strict load rules.
LABELLED_CTES = (
    "WITH "
    + TRIMMED_CTE
    + f""",
dedup AS (SELECT DISTINCT {BUSINESS} FROM trimmed),
typed AS (
  SELECT {TYPED_ID} AS typed_id, *,
         CASE WHEN interchange_id IS NULL THEN 'null_id'
              WHEN {TYPED_ID} IS NULL THEN 'bad_type'
              WHEN {TOO_LONG} THEN 'too_long' END AS early
  FROM dedup
),
reached AS (SELECT typed_id, count(*) AS n FROM typed WHERE early IS NULL GROUP BY typed_id),
labelled AS (
  SELECT t.typed_id AS interchange_id, t.reporting_date, t.card_number,
         t.acquirer_network_group, t.merchant, t.usage_type, t.product_type,
         t.settlement_amount, t.interchange_revenue, t.transaction_count,
         t.interchange_id AS raw_id,
         coalesce(t.early, CASE WHEN r.n > 1 THEN 'id_conflict' END) AS reject_reason
  FROM typed t LEFT JOIN reached r ON t.early IS NULL AND t.typed_id = r.typed_id
),
accepted AS (SELECT * FROM labelled WHERE reject_reason IS NULL)"""
)

# The star built from accepted rows.
STAR_CTES = (
    LABELLED_CTES
    + """,
dim_date AS (
  SELECT DISTINCT CAST(year(reporting_date) * 10000 + month(reporting_date) * 100
                       + day(reporting_date) AS INTEGER) AS date_key,
         reporting_date AS full_date, CAST(year(reporting_date) AS INTEGER) AS year,
         CAST(month(reporting_date) AS INTEGER) AS month, monthname(reporting_date) AS month_name,
         CAST(quarter(reporting_date) AS INTEGER) AS quarter
  FROM accepted WHERE reporting_date IS NOT NULL
),
dim_merchant AS (
  SELECT CAST(row_number() OVER (ORDER BY m) AS BIGINT) AS merchant_key, m AS merchant_name
  FROM (SELECT DISTINCT merchant AS m FROM accepted WHERE merchant <> '')
),
dim_card AS (
  SELECT CAST(row_number() OVER (ORDER BY c) AS BIGINT) AS card_key, c AS card_number
  FROM (SELECT DISTINCT card_number AS c FROM accepted WHERE card_number <> '')
),
dim_acquirer AS (
  SELECT CAST(row_number() OVER (ORDER BY a) AS BIGINT) AS acquirer_key, a AS acquirer_network_group
  FROM (SELECT DISTINCT acquirer_network_group AS a FROM accepted WHERE acquirer_network_group <> '')
),
pairs AS (
  SELECT nullif(usage_type, '') AS usage_type, nullif(product_type, '') AS product_type
  FROM accepted
),
dim_category AS (
  SELECT CAST(row_number() OVER (ORDER BY usage_type NULLS FIRST, product_type NULLS FIRST) AS BIGINT)
           AS category_key, usage_type, product_type,
         concat_ws(' - ', usage_type, product_type) AS combined_category
  FROM (SELECT DISTINCT usage_type, product_type FROM pairs
        WHERE usage_type IS NOT NULL OR product_type IS NOT NULL)
),
fact_interchange AS (
  SELECT a.interchange_id,
         CAST(year(a.reporting_date) * 10000 + month(a.reporting_date) * 100
              + day(a.reporting_date) AS INTEGER) AS date_key,
         m.merchant_key, c.card_key, q.acquirer_key, g.category_key,
         a.settlement_amount, a.interchange_revenue, a.transaction_count
  FROM accepted a
  LEFT JOIN dim_merchant m ON a.merchant = m.merchant_name
  LEFT JOIN dim_card c ON a.card_number = c.card_number
  LEFT JOIN dim_acquirer q ON a.acquirer_network_group = q.acquirer_network_group
  LEFT JOIN dim_category g ON nullif(a.usage_type, '') IS NOT DISTINCT FROM g.usage_type
                          AND nullif(a.product_type, '') IS NOT DISTINCT FROM g.product_type
)"""
)


def bps(numerator: str, denominator: str) -> str:
    """Whole basis points of numerator / denominator, half away from zero, from whole cents."""
    n = f"CAST(({numerator}) * 100 AS HUGEINT)"
    d = f"CAST(({denominator}) * 100 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN {d} <> 0 THEN ((20000 * abs({n}) + abs({d})) // (2 * abs({d})))"
        f" * sign({n}) * sign({d}) END AS BIGINT)"
    )


M28 = "DECIMAL(28,2)"

SCAN_STAGING = "SELECT * FROM settlement_feed"

DQ_NULL_CHECK = """
SELECT CASE WHEN EXISTS (
  SELECT 1 FROM settlement_feed WHERE interchange_id IS NULL OR reporting_date IS NULL
    OR card_number IS NULL OR acquirer_network_group IS NULL OR merchant IS NULL
    OR usage_type IS NULL OR product_type IS NULL OR settlement_amount IS NULL
    OR interchange_revenue IS NULL OR transaction_count IS NULL)
  THEN 'NULLS Found' ELSE 'NO NULLS Found' END AS null_check
"""

DQ_NULL_COUNTS = "SELECT " + ", ".join(
    f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_{c}"
    for c in BUSINESS.split(", ")
) + " FROM settlement_feed"

DQ_DUPLICATE_IDS = """
SELECT interchange_id, CAST(count(*) AS BIGINT) AS cnt
FROM settlement_feed GROUP BY interchange_id HAVING count(*) > 1
"""

DQ_NEGATIVE_AMOUNTS = f"""
SELECT {BUSINESS} FROM settlement_feed
WHERE settlement_amount < 0 OR interchange_revenue < 0
"""

DQ_MISSING_MERCHANT = f"""
SELECT {BUSINESS} FROM settlement_feed WHERE merchant IS NULL OR trim(merchant, ' ') = ''
"""

DQ_INVALID_COUNT = f"SELECT {BUSINESS} FROM settlement_feed WHERE transaction_count <= 0"

DQ_DUPLICATE_ROWS = f"""
SELECT * FROM (
  SELECT {BUSINESS}, CAST(row_number() OVER (PARTITION BY {BUSINESS}) AS INTEGER) AS rn
  FROM settlement_feed
) WHERE rn > 1
"""

CLEAN_TRIM = "WITH " + TRIMMED_CTE + f" SELECT {BUSINESS} FROM trimmed"

CLEAN_DROP_DUPLICATES = "WITH " + TRIMMED_CTE + f" SELECT DISTINCT {BUSINESS} FROM trimmed"

CLEAN_CONFORM_TYPES = (
    "WITH "
    + TRIMMED_CTE
    + f""", dedup AS (SELECT DISTINCT {BUSINESS} FROM trimmed)
SELECT {TYPED_ID} AS interchange_id, reporting_date, card_number, acquirer_network_group,
       merchant, usage_type, product_type, settlement_amount, interchange_revenue,
       transaction_count, interchange_id AS raw_id,
       (interchange_id IS NOT NULL AND {TYPED_ID} IS NULL) AS bad_type
FROM dedup"""
)

CLEAN_QUARANTINE = LABELLED_CTES + " SELECT * FROM labelled"

VALIDATE_AND_QUARANTINE_FEED = CLEAN_QUARANTINE

CLEAN_QUARANTINE_STRICT = (
    LABELLED_CTES
    + """
SELECT interchange_id, reporting_date, card_number, acquirer_network_group, merchant,
       usage_type, product_type, settlement_amount, interchange_revenue, transaction_count,
       raw_id,
       CASE WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN merchant IS NULL OR merchant = '' THEN 'missing_merchant'
            WHEN interchange_id IS NULL OR reporting_date IS NULL OR card_number IS NULL
              OR acquirer_network_group IS NULL OR usage_type IS NULL OR product_type IS NULL
              OR settlement_amount IS NULL OR interchange_revenue IS NULL
              OR transaction_count IS NULL THEN 'null_field'
            WHEN settlement_amount < 0 OR interchange_revenue < 0 THEN 'negative_amount'
            WHEN transaction_count <= 0 THEN 'invalid_count' END AS reject_reason
FROM labelled"""
)

SPELLINGS_CTE = (
    "WITH "
    + TRIMMED_CTE
    + """,
spellings AS (
  SELECT merchant AS spelling, lower(merchant) AS fold_key, CAST(count(*) AS BIGINT) AS rows
  FROM trimmed WHERE merchant IS NOT NULL AND merchant <> '' GROUP BY merchant
),
chosen AS (
  SELECT *, first_value(spelling) OVER (PARTITION BY fold_key ORDER BY rows DESC, spelling) AS chosen,
         CAST(count(*) OVER (PARTITION BY fold_key) AS INTEGER) AS variants
  FROM spellings
)"""
)

CLEAN_FOLD_SPELLINGS = (
    SPELLINGS_CTE
    + """
SELECT t.interchange_id, t.reporting_date, t.card_number, t.acquirer_network_group,
       coalesce(c.chosen, t.merchant) AS merchant, t.usage_type, t.product_type,
       t.settlement_amount, t.interchange_revenue, t.transaction_count
FROM trimmed t LEFT JOIN chosen c ON t.merchant = c.spelling"""
)

MERCHANT_SPELLING_REPORT = (
    SPELLINGS_CTE + " SELECT fold_key, spelling, rows, chosen, variants FROM chosen WHERE variants > 1"
)

DIM_DATE = STAR_CTES + " SELECT * FROM dim_date"
DIM_MERCHANT = STAR_CTES + " SELECT * FROM dim_merchant"
DIM_CARD = STAR_CTES + " SELECT * FROM dim_card"
DIM_ACQUIRER = STAR_CTES + " SELECT * FROM dim_acquirer"
DIM_CATEGORY = STAR_CTES + " SELECT * FROM dim_category"
FACT_INTERCHANGE = STAR_CTES + " SELECT * FROM fact_interchange"
LOAD_STAR_SCHEMA = FACT_INTERCHANGE
STAR_WRITE_READ = FACT_INTERCHANGE

CHECK_PRIMARY_KEYS = (
    STAR_CTES
    + ", "
    + ", ".join(
        f"""pk_{t} AS (SELECT '{t}' AS table_name,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(CASE WHEN k IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS duplicate_keys
  FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY {k}))"""
        for t, k in [
            ("dim_date", "date_key"),
            ("dim_merchant", "merchant_key"),
            ("dim_card", "card_key"),
            ("dim_acquirer", "acquirer_key"),
            ("dim_category", "category_key"),
            ("fact_interchange", "interchange_id"),
        ]
    )
    + " SELECT * FROM pk_dim_date UNION ALL SELECT * FROM pk_dim_merchant UNION ALL "
    "SELECT * FROM pk_dim_card UNION ALL SELECT * FROM pk_dim_acquirer UNION ALL "
    "SELECT * FROM pk_dim_category UNION ALL SELECT * FROM pk_fact_interchange"
)

CHECK_FOREIGN_KEYS = STAR_CTES + " " + " UNION ALL ".join(
    f"""SELECT '{k}' AS foreign_key, CAST(count(*) AS BIGINT) AS orphan_rows
FROM fact_interchange f WHERE f.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{k} = f.{k})"""
    for k, t in [
        ("date_key", "dim_date"),
        ("merchant_key", "dim_merchant"),
        ("card_key", "dim_card"),
        ("acquirer_key", "dim_acquirer"),
        ("category_key", "dim_category"),
    ]
)

MERCHANT_TOTALS_CTE = f""",
merchant_totals AS (
  SELECT m.merchant_name, CAST(sum(f.settlement_amount) AS {M28}) AS volume,
         CAST(sum(f.interchange_revenue) AS {M28}) AS revenue
  FROM fact_interchange f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  GROUP BY m.merchant_name
)"""

KPI_TOP_MERCHANTS = (
    STAR_CTES
    + MERCHANT_TOTALS_CTE
    + """
SELECT merchant_name, volume AS interchange_volume FROM merchant_totals
ORDER BY volume DESC NULLS LAST, merchant_name LIMIT 10"""
)


def percent_text(b: str) -> str:
    """Whole basis points as '1,234.50%' text."""
    return (
        f"CASE WHEN {b} IS NOT NULL THEN (CASE WHEN {b} < 0 THEN '-' ELSE '' END) || "
        f"format('{{:,}}', abs({b}) // 100) || '.' || lpad(CAST(abs({b}) % 100 AS VARCHAR), 2, '0')"
        " || '%' END"
    )


KPI_INTERCHANGE_RATE = (
    STAR_CTES
    + MERCHANT_TOTALS_CTE
    + f""",
rated AS (SELECT *, {bps("revenue", "volume")} AS b FROM merchant_totals)
SELECT merchant_name, revenue AS total_interchange_revenue, volume AS total_settlement_amount,
       {percent_text("b")} AS interchange_rate_percentage
FROM rated
ORDER BY CASE WHEN volume <> 0 THEN CAST(revenue AS DECIMAL(38,10)) / volume END DESC NULLS LAST,
         merchant_name"""
)

KPI_MERCHANT_RANK = (
    STAR_CTES
    + MERCHANT_TOTALS_CTE
    + """
SELECT merchant_name, volume AS total_interchange_volume,
       CAST(rank() OVER (ORDER BY volume DESC NULLS LAST) AS INTEGER) AS merchant_rank
FROM merchant_totals ORDER BY merchant_rank, merchant_name"""
)

MONTHLY_CTE = f""",
monthly AS (
  SELECT f.merchant_key, m.merchant_name, d.year, d.month,
         CAST(sum(f.interchange_revenue) AS {M28}) AS total_revenue
  FROM fact_interchange f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY f.merchant_key, m.merchant_name, d.year, d.month
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY total_revenue DESC NULLS LAST)
                 AS INTEGER) AS revenue_rank
  FROM monthly
),
with_prev AS (
  SELECT r.*, p.revenue_rank AS prev_rank, p.total_revenue AS prev_revenue
  FROM ranked r LEFT JOIN ranked p ON p.merchant_key = r.merchant_key
   AND p.year * 12 + p.month = r.year * 12 + r.month - 1
)"""

KPI_MONTHLY_RANK = STAR_CTES + MONTHLY_CTE + " SELECT merchant_key, merchant_name, year, month, total_revenue, revenue_rank FROM ranked"

KPI_RANK_CHANGE = (
    STAR_CTES
    + MONTHLY_CTE
    + """
SELECT merchant_key, merchant_name, year, month, total_revenue, revenue_rank, prev_rank,
       CAST(prev_rank - revenue_rank AS INTEGER) AS rank_change
FROM with_prev"""
)

KPI_REVENUE_TREND = (
    STAR_CTES
    + MONTHLY_CTE
    + f"""
SELECT merchant_key, merchant_name, year, month, total_revenue, prev_revenue,
       CAST(total_revenue - prev_revenue AS DECIMAL(29,2)) AS revenue_change,
       {bps("total_revenue - prev_revenue", "abs(prev_revenue)")} AS growth_bps
FROM with_prev"""
)

MONTHLY_TOP_MOVERS = (
    STAR_CTES
    + MONTHLY_CTE
    + """
SELECT year, month, place, merchant_key, merchant_name, revenue_rank, prev_rank, rank_change FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                 ORDER BY rank_change DESC, revenue_rank, merchant_key) AS INTEGER) AS place
  FROM (SELECT *, CAST(prev_rank - revenue_rank AS INTEGER) AS rank_change FROM with_prev)
  WHERE rank_change > 0
) WHERE place <= 5"""
)

MERCHANT_YTD_REVENUE = (
    STAR_CTES
    + MONTHLY_CTE
    + f"""
SELECT merchant_key, merchant_name, year, month, total_revenue,
       CAST(sum(total_revenue) OVER (PARTITION BY merchant_key, year ORDER BY month
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {M28}) AS ytd_revenue
FROM ranked"""
)


def performance(join: str, labels: str) -> str:
    return (
        STAR_CTES
        + f""",
totals AS (
  SELECT {labels}, CAST(sum(f.settlement_amount) AS {M28}) AS total_volume,
         CAST(sum(f.interchange_revenue) AS {M28}) AS total_revenue,
         CAST(sum(f.transaction_count) AS BIGINT) AS total_transactions
  FROM fact_interchange f {join} GROUP BY {labels}
)
SELECT {labels.replace("d.", "")}, total_volume, total_revenue, total_transactions,
       {bps("total_revenue", "total_volume")} AS rate_bps,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM totals"""
    )


KPI_CARD_PERFORMANCE = performance("JOIN dim_card d ON f.card_key = d.card_key", "d.card_number")
KPI_ACQUIRER_PERFORMANCE = performance(
    "JOIN dim_acquirer d ON f.acquirer_key = d.acquirer_key", "d.acquirer_network_group"
)
KPI_CATEGORY_PERFORMANCE = performance(
    "JOIN dim_category d ON f.category_key = d.category_key",
    "d.usage_type, d.product_type, d.combined_category",
)
KPI_QUARTER_PERFORMANCE = performance("JOIN dim_date d ON f.date_key = d.date_key", "d.year, d.quarter")

PERIOD_ROLLUP = (
    STAR_CTES
    + f"""
SELECT CASE grouping(d.year, d.quarter, d.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       d.year, d.quarter, d.month,
       CAST(sum(f.settlement_amount) AS {M28}) AS volume,
       CAST(sum(f.interchange_revenue) AS {M28}) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM fact_interchange f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ROLLUP (d.year, d.quarter, d.month)"""
)

MONTHLY_ACTIVE_CARDS = (
    STAR_CTES
    + """
SELECT d.year, d.month, CAST(count(DISTINCT f.card_key) AS BIGINT) AS active_cards,
       CAST(count(DISTINCT f.merchant_key) AS BIGINT) AS active_merchants,
       CAST(count(DISTINCT f.acquirer_key) AS BIGINT) AS active_acquirers,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(f.transaction_count) AS BIGINT) AS transactions
FROM fact_interchange f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month"""
)

MERCHANT_MONTH_SHARE = (
    STAR_CTES
    + f""",
mm AS (
  SELECT m.merchant_name, d.year, d.month, CAST(sum(f.settlement_amount) AS {M28}) AS volume
  FROM fact_interchange f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  JOIN dim_date d ON f.date_key = d.date_key GROUP BY m.merchant_name, d.year, d.month
),
mv AS (SELECT *, CAST(sum(volume) OVER (PARTITION BY year, month) AS {M28}) AS month_volume FROM mm)
SELECT merchant_name, year, month, volume, month_volume, {bps("volume", "month_volume")} AS share_bps
FROM mv"""
)

TOP_CARDS_PER_MERCHANT = (
    STAR_CTES
    + f"""
SELECT merchant_name, place, card_number, volume FROM (
  SELECT m.merchant_name, c.card_number, CAST(sum(f.settlement_amount) AS {M28}) AS volume,
         CAST(row_number() OVER (PARTITION BY m.merchant_name
              ORDER BY sum(f.settlement_amount) DESC NULLS LAST, c.card_number) AS INTEGER) AS place
  FROM fact_interchange f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  JOIN dim_card c ON f.card_key = c.card_key GROUP BY m.merchant_name, c.card_number
) WHERE place <= 3"""
)

NEW_CARDS_BY_MONTH = (
    STAR_CTES
    + f""",
cm AS (
  SELECT f.card_key, d.year, d.month, sum(f.settlement_amount) AS volume,
         row_number() OVER (PARTITION BY f.card_key ORDER BY d.year, d.month) AS k
  FROM fact_interchange f JOIN dim_card c ON f.card_key = c.card_key
  JOIN dim_date d ON f.date_key = d.date_key GROUP BY f.card_key, d.year, d.month
)
SELECT year, month, CAST(count(*) AS BIGINT) AS new_cards, CAST(sum(volume) AS {M28}) AS new_card_volume
FROM cm WHERE k = 1 GROUP BY year, month"""
)

REFUND_SUMMARY = (
    STAR_CTES
    + f""",
r AS (
  SELECT m.merchant_name,
         CAST(count(CASE WHEN f.settlement_amount < 0 THEN 1 END) AS BIGINT) AS refund_rows,
         CAST(coalesce(-sum(CASE WHEN f.settlement_amount < 0 THEN f.settlement_amount END), 0) AS {M28})
           AS refund_amount,
         CAST(coalesce(sum(CASE WHEN f.settlement_amount > 0 THEN f.settlement_amount END), 0) AS {M28})
           AS sales_amount
  FROM fact_interchange f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  GROUP BY m.merchant_name
)
SELECT *, {bps("refund_amount", "sales_amount")} AS refund_bps FROM r"""
)

RATE_BAND_HISTOGRAM = (
    STAR_CTES
    + f""",
cents AS (
  SELECT g.product_type, f.settlement_amount,
         CAST(f.interchange_revenue * 100 AS HUGEINT) * 400 AS n, nullif(CAST(f.settlement_amount * 100 AS HUGEINT), 0) AS d
  FROM fact_interchange f JOIN dim_category g ON f.category_key = g.category_key
)
SELECT product_type,
       CAST(25 * (n // d - CASE WHEN n % d <> 0 AND (n < 0) <> (d < 0) THEN 1 ELSE 0 END) AS BIGINT) AS band_start_bps,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(settlement_amount) AS {M28}) AS volume
FROM cents
GROUP BY 1, 2"""
)

DIM_EXTEND_KEYS = (
    STAR_CTES
    + """,
new_names AS (
  SELECT DISTINCT merchant AS merchant_name FROM accepted
  WHERE merchant <> '' AND merchant NOT IN (SELECT merchant_name FROM merchant_keys)
)
SELECT merchant_key, merchant_name FROM merchant_keys
UNION ALL
SELECT CAST((SELECT max(merchant_key) FROM merchant_keys) + row_number() OVER (ORDER BY merchant_name)
            AS BIGINT), merchant_name
FROM new_names"""
)

FEED_CHECK_SUMMARY = (
    "WITH checks AS (SELECT "
    + ", ".join(
        f"CAST(count(CASE WHEN {c} IS NULL THEN 1 END) AS BIGINT) AS null_{c}"
        for c in BUSINESS.split(", ")
    )
    + """,
  CAST(count(CASE WHEN settlement_amount < 0 OR interchange_revenue < 0 THEN 1 END) AS BIGINT) AS negative_amount,
  CAST(count(CASE WHEN merchant IS NULL OR trim(merchant, ' ') = '' THEN 1 END) AS BIGINT) AS missing_merchant,
  CAST(count(CASE WHEN transaction_count <= 0 THEN 1 END) AS BIGINT) AS invalid_count,
  CAST((SELECT count(*) FROM (SELECT interchange_id FROM settlement_feed GROUP BY interchange_id
        HAVING count(*) > 1)) AS BIGINT) AS duplicate_id_groups,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT """
    + BUSINESS
    + """ FROM settlement_feed)) AS BIGINT) AS surplus_copy
  FROM settlement_feed)
SELECT check_name, flagged FROM checks UNPIVOT (flagged FOR check_name IN (COLUMNS(*)))"""
)

DQ_TREND_BY_MONTH = f"""
WITH per_row AS (
  SELECT {BUSINESS}, count(*) AS n FROM settlement_feed GROUP BY ALL
)
SELECT CAST(year(reporting_date) AS INTEGER) AS year, CAST(month(reporting_date) AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN interchange_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_id,
       CAST(sum(CASE WHEN settlement_amount < 0 OR interchange_revenue < 0 THEN n ELSE 0 END) AS BIGINT)
         AS negative_amount,
       CAST(sum(CASE WHEN merchant IS NULL OR trim(merchant, ' ') = '' THEN n ELSE 0 END) AS BIGINT)
         AS missing_merchant,
       CAST(sum(CASE WHEN transaction_count <= 0 THEN n ELSE 0 END) AS BIGINT) AS invalid_count,
       CAST(sum(n - 1) AS BIGINT) AS surplus_copy
FROM per_row GROUP BY 1, 2
"""

BATCH_CONTROL_TOTALS = f"""
WITH d AS (SELECT *, count(*) AS n FROM settlement_feed GROUP BY ALL)
SELECT batch_id, max(received_at) AS received_at, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(n - 1) AS BIGINT) AS copy_rows,
       CAST(sum(CASE WHEN interchange_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_id_rows,
       CAST(sum(settlement_amount * n) AS {M28}) AS settlement_total,
       CAST(sum(interchange_revenue * n) AS {M28}) AS revenue_total,
       CAST(sum(transaction_count * n) AS BIGINT) AS transaction_total
FROM d GROUP BY batch_id
"""

LATE_ARRIVAL_REPORT = f"""
WITH l AS (
  SELECT reporting_date, settlement_amount,
         CAST(CAST(timezone('UTC', received_at) AS DATE) - reporting_date AS INTEGER) AS lag_days
  FROM settlement_feed WHERE reporting_date IS NOT NULL
)
SELECT CAST(year(reporting_date) AS INTEGER) AS year, CAST(month(reporting_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN lag_days > 3 THEN 1 END) AS BIGINT) AS late_rows,
       CAST(count(CASE WHEN lag_days > 30 THEN 1 END) AS BIGINT) AS very_late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       CAST(sum(CASE WHEN lag_days > 3 THEN settlement_amount END) AS {M28}) AS late_settlement
FROM l GROUP BY 1, 2
"""

ACQUIRER_RECEIPT_LAG = f"""
WITH l AS (
  SELECT trim(acquirer_network_group, ' ') AS acquirer_network_group, settlement_amount,
         CAST(CAST(timezone('UTC', received_at) AS DATE) - reporting_date AS INTEGER) AS lag_days
  FROM settlement_feed WHERE reporting_date IS NOT NULL
)
SELECT acquirer_network_group, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN lag_days <= 0 THEN 1 END) AS BIGINT) AS same_day_rows,
       CAST(count(CASE WHEN lag_days > 0 AND lag_days <= 3 THEN 1 END) AS BIGINT) AS on_time_rows,
       CAST(count(CASE WHEN lag_days > 3 AND lag_days <= 30 THEN 1 END) AS BIGINT) AS late_rows,
       CAST(count(CASE WHEN lag_days > 30 THEN 1 END) AS BIGINT) AS very_late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       CAST(sum(CASE WHEN lag_days > 3 THEN settlement_amount END) AS {M28}) AS late_settlement
FROM l GROUP BY 1
"""

RESEND_REPORT = (
    "WITH "
    + TRIMMED_CTE
    + f""",
per_file AS (
  SELECT {BUSINESS}, batch_id, max(received_at) AS recv, count(*) AS n FROM trimmed GROUP BY ALL
),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY {BUSINESS} ORDER BY recv, batch_id) = 1 AS is_new
  FROM per_file
)
SELECT batch_id, max(recv) AS received_at, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(CASE WHEN is_new THEN 1 END) AS BIGINT) AS new_rows,
       CAST(count(CASE WHEN NOT is_new THEN 1 END) AS BIGINT) AS resent_rows,
       CAST(sum(n - 1) AS BIGINT) AS in_file_copies
FROM marked GROUP BY batch_id"""
)

MERCHANT_ACTIVITY_SPAN = (
    "WITH "
    + TRIMMED_CTE
    + """
SELECT merchant, min(reporting_date) AS first_reporting_date, max(reporting_date) AS last_reporting_date,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT nullif(card_number, '')) AS BIGINT) AS distinct_cards
FROM trimmed WHERE merchant IS NOT NULL AND merchant <> '' GROUP BY merchant"""
)

RECONCILE_FEED_TO_FACT = (
    STAR_CTES
    + f"""
SELECT CAST((SELECT count(*) FROM settlement_feed) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM settlement_feed) - (SELECT count(*) FROM labelled) AS BIGINT)
         AS copies_removed,
       CAST((SELECT count(*) FROM labelled WHERE reject_reason = 'null_id') AS BIGINT) AS null_id,
       CAST((SELECT count(*) FROM labelled WHERE reject_reason = 'bad_type') AS BIGINT) AS bad_type,
       CAST((SELECT count(*) FROM labelled WHERE reject_reason = 'too_long') AS BIGINT) AS too_long,
       CAST((SELECT count(*) FROM labelled WHERE reject_reason = 'id_conflict') AS BIGINT) AS id_conflict,
       CAST((SELECT count(*) FROM fact_interchange) AS BIGINT) AS fact_rows,
       CAST((SELECT sum(settlement_amount) FROM accepted) AS {M28}) AS accepted_settlement,
       CAST((SELECT sum(settlement_amount) FROM fact_interchange) AS {M28}) AS fact_settlement,
       CAST((SELECT sum(interchange_revenue) FROM accepted) AS {M28}) AS accepted_revenue,
       CAST((SELECT sum(interchange_revenue) FROM fact_interchange) AS {M28}) AS fact_revenue"""
)

ALL_LINES_CTE = (
    "WITH "
    + TRIMMED_CTE
    + f""",
all_lines AS (
  SELECT {TYPED_ID} AS id, * EXCLUDE (interchange_id) FROM trimmed WHERE {TYPED_ID} IS NOT NULL
)"""
)
LINES_CTE = ALL_LINES_CTE + f", lines AS (SELECT * FROM all_lines WHERE NOT {TOO_LONG})"

VCOLS = (
    "id, reporting_date, card_number, acquirer_network_group, merchant, usage_type, "
    "product_type, settlement_amount, interchange_revenue, transaction_count"
)

UPSERT_FEED_CORRECTIONS = (
    LINES_CTE
    + f""",
latest AS (SELECT *, max(received_at) OVER (PARTITION BY id) AS last_at FROM lines),
versions AS (
  SELECT {VCOLS}, received_at, min(batch_id) AS batch_id FROM latest
  WHERE received_at = last_at GROUP BY ALL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS k FROM versions)
SELECT id AS interchange_id, reporting_date, card_number, acquirer_network_group, merchant,
       usage_type, product_type, settlement_amount, interchange_revenue, transaction_count,
       batch_id, received_at
FROM counted WHERE k = 1"""
)

SETTLEMENT_VERSION_HISTORY = (
    ALL_LINES_CTE
    + f""",
v AS (SELECT {VCOLS}, min(received_at) AS valid_from FROM all_lines GROUP BY ALL),
o AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version_no, lead(valid_from) OVER w AS valid_to
  FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from, reporting_date NULLS FIRST,
    card_number NULLS FIRST, acquirer_network_group NULLS FIRST, merchant NULLS FIRST,
    usage_type NULLS FIRST, product_type NULLS FIRST, settlement_amount NULLS FIRST,
    interchange_revenue NULLS FIRST, transaction_count NULLS FIRST)
)
SELECT id AS interchange_id, reporting_date, card_number, acquirer_network_group, merchant,
       usage_type, product_type, settlement_amount, interchange_revenue, transaction_count,
       version_no, valid_from, valid_to, valid_to IS NULL AS is_current
FROM o"""
)

CORRECTION_AUDIT = (
    ALL_LINES_CTE
    + f""",
v AS (SELECT {VCOLS}, min(received_at) AS first_at, max(received_at) AS last_at FROM all_lines GROUP BY ALL),
a AS (
  SELECT id, count(*) AS versions, min(first_at) AS first_received, max(last_at) AS last_received,
         arg_max(struct_pack(v := settlement_amount),
                 (-epoch_us(first_at), settlement_amount IS NOT NULL, settlement_amount)).v
           AS first_settlement,
         arg_max(struct_pack(v := settlement_amount),
                 (last_at, settlement_amount IS NOT NULL, settlement_amount)).v AS last_settlement
  FROM v GROUP BY id HAVING count(*) > 1
)
SELECT id AS interchange_id, CAST(versions AS INTEGER) AS versions, first_received, last_received,
       first_settlement, last_settlement,
       CAST(last_settlement - first_settlement AS DECIMAL(19,2)) AS settlement_change
FROM a"""
)

DIMENSION_CONFORMANCE = (
    STAR_CTES
    + """,
seen_m AS (SELECT merchant AS m, count(*) AS n FROM accepted WHERE merchant <> '' GROUP BY 1),
seen_a AS (SELECT acquirer_network_group AS m, count(*) AS n FROM accepted
           WHERE acquirer_network_group <> '' GROUP BY 1),
seen_c AS (SELECT usage_type, product_type, count(*) AS n FROM pairs
           WHERE usage_type IS NOT NULL OR product_type IS NOT NULL GROUP BY 1, 2)
SELECT 'merchant' AS dimension, m AS member, 'new' AS side, CAST(n AS BIGINT) AS rows FROM seen_m
  WHERE m NOT IN (SELECT merchant_name FROM merchant_keys)
UNION ALL SELECT DISTINCT 'merchant', merchant_name, 'retired', 0 FROM merchant_keys
  WHERE merchant_name NOT IN (SELECT m FROM seen_m)
UNION ALL SELECT 'acquirer', m, 'new', n FROM seen_a
  WHERE m NOT IN (SELECT acquirer_network_group FROM acquirer_keys)
UNION ALL SELECT DISTINCT 'acquirer', acquirer_network_group, 'retired', 0 FROM acquirer_keys
  WHERE acquirer_network_group NOT IN (SELECT m FROM seen_a)
UNION ALL SELECT 'category', coalesce(s.usage_type, '') || ' - ' || coalesce(s.product_type, ''), 'new', s.n
  FROM seen_c s WHERE NOT EXISTS (SELECT 1 FROM category_keys k
    WHERE k.usage_type IS NOT DISTINCT FROM s.usage_type AND k.product_type IS NOT DISTINCT FROM s.product_type)
UNION ALL SELECT DISTINCT 'category', coalesce(k.usage_type, '') || ' - ' || coalesce(k.product_type, ''),
  'retired', 0
  FROM category_keys k WHERE NOT EXISTS (SELECT 1 FROM seen_c s
    WHERE k.usage_type IS NOT DISTINCT FROM s.usage_type AND k.product_type IS NOT DISTINCT FROM s.product_type)"""
)

INCREMENTAL_STAR_LOAD = (
    STAR_CTES
    + """,
ext_m AS (
  SELECT merchant_key, merchant_name FROM merchant_keys
  UNION ALL
  SELECT (SELECT max(merchant_key) FROM merchant_keys) + row_number() OVER (ORDER BY m), m
  FROM (SELECT DISTINCT merchant AS m FROM accepted
        WHERE merchant <> '' AND merchant NOT IN (SELECT merchant_name FROM merchant_keys))
),
ext_a AS (
  SELECT acquirer_key, acquirer_network_group FROM acquirer_keys
  UNION ALL
  SELECT (SELECT max(acquirer_key) FROM acquirer_keys) + row_number() OVER (ORDER BY a), a
  FROM (SELECT DISTINCT acquirer_network_group AS a FROM accepted
        WHERE acquirer_network_group <> ''
          AND acquirer_network_group NOT IN (SELECT acquirer_network_group FROM acquirer_keys))
),
new_pairs AS (
  SELECT DISTINCT usage_type, product_type FROM pairs p
  WHERE (usage_type IS NOT NULL OR product_type IS NOT NULL) AND NOT EXISTS (
    SELECT 1 FROM category_keys k WHERE k.usage_type IS NOT DISTINCT FROM p.usage_type
      AND k.product_type IS NOT DISTINCT FROM p.product_type)
),
ext_c AS (
  SELECT category_key, usage_type, product_type FROM category_keys
  UNION ALL
  SELECT (SELECT max(category_key) FROM category_keys)
         + row_number() OVER (ORDER BY usage_type NULLS FIRST, product_type NULLS FIRST),
         usage_type, product_type
  FROM new_pairs
),
m1 AS (SELECT merchant_name, min(merchant_key) AS k FROM ext_m GROUP BY 1),
a1 AS (SELECT acquirer_network_group, min(acquirer_key) AS k FROM ext_a GROUP BY 1),
c1 AS (SELECT usage_type, product_type, min(category_key) AS k FROM ext_c GROUP BY 1, 2)
SELECT a.interchange_id,
       CAST(year(a.reporting_date) * 10000 + month(a.reporting_date) * 100 + day(a.reporting_date)
            AS INTEGER) AS date_key,
       CAST(m1.k AS BIGINT) AS merchant_key, c.card_key, CAST(a1.k AS BIGINT) AS acquirer_key,
       CAST(c1.k AS BIGINT) AS category_key,
       a.settlement_amount, a.interchange_revenue, a.transaction_count
FROM accepted a
LEFT JOIN m1 ON a.merchant = m1.merchant_name
LEFT JOIN dim_card c ON a.card_number = c.card_number
LEFT JOIN a1 ON a.acquirer_network_group = a1.acquirer_network_group
LEFT JOIN c1 ON nullif(a.usage_type, '') IS NOT DISTINCT FROM c1.usage_type
            AND nullif(a.product_type, '') IS NOT DISTINCT FROM c1.product_type
            AND (nullif(a.usage_type, '') IS NOT NULL OR nullif(a.product_type, '') IS NOT NULL)"""
)

ACQUIRER_MONTH_SHARE = (
    STAR_CTES
    + f""",
am AS (
  SELECT q.acquirer_network_group, d.year, d.month, CAST(sum(f.settlement_amount) AS {M28}) AS volume
  FROM fact_interchange f JOIN dim_acquirer q ON f.acquirer_key = q.acquirer_key
  JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3
),
av AS (SELECT *, CAST(sum(volume) OVER (PARTITION BY year, month) AS {M28}) AS month_volume FROM am)
SELECT acquirer_network_group, year, month, volume, month_volume,
       {bps("volume", "month_volume")} AS share_bps
FROM av"""
)

MERCHANT_TOP10_MONTHS = (
    STAR_CTES
    + MONTHLY_CTE
    + """,
t AS (SELECT merchant_key, merchant_name, year * 12 + month - 1 AS m FROM ranked WHERE revenue_rank <= 10),
i AS (SELECT *, m - row_number() OVER (PARTITION BY merchant_key ORDER BY m) AS island FROM t),
r AS (SELECT merchant_key, merchant_name, island, count(*) AS len, min(m) AS start FROM i GROUP BY 1, 2, 3),
best AS (
  SELECT merchant_key, merchant_name, CAST(sum(len) AS INTEGER) AS top_months,
         CAST(max(len) AS INTEGER) AS longest_run, arg_min(start, (-len, start)) AS s
  FROM r GROUP BY 1, 2
)
SELECT merchant_key, merchant_name, top_months, longest_run,
       CAST(s // 12 AS INTEGER) AS longest_run_start_year,
       CAST(s % 12 + 1 AS INTEGER) AS longest_run_start_month
FROM best"""
)

ACQUIRER_RATE_DRIFT = (
    STAR_CTES
    + f""",
ap AS (
  SELECT q.acquirer_network_group, g.product_type, d.year, d.month,
         CAST(sum(f.settlement_amount) AS {M28}) AS volume,
         CAST(sum(f.interchange_revenue) AS {M28}) AS revenue
  FROM fact_interchange f JOIN dim_acquirer q ON f.acquirer_key = q.acquirer_key
  JOIN dim_category g ON f.category_key = g.category_key
  JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3, 4
),
rated AS (SELECT *, {bps("revenue", "volume")} AS rate_bps FROM ap)
SELECT r.acquirer_network_group, r.product_type, r.year, r.month, r.volume, r.revenue,
       r.rate_bps, p.rate_bps AS prev_rate_bps, r.rate_bps - p.rate_bps AS rate_change_bps
FROM rated r LEFT JOIN rated p
  ON r.acquirer_network_group = p.acquirer_network_group
 AND r.product_type IS NOT DISTINCT FROM p.product_type
 AND p.year * 12 + p.month = r.year * 12 + r.month - 1"""
)

CARD_DORMANCY = (
    STAR_CTES
    + """,
days AS (
  SELECT DISTINCT f.card_key, f.merchant_key, d.full_date
  FROM fact_interchange f JOIN dim_date d ON f.date_key = d.date_key
  WHERE f.card_key IS NOT NULL AND f.merchant_key IS NOT NULL
),
gaps AS (
  SELECT *, lag(full_date) OVER (PARTITION BY card_key, merchant_key ORDER BY full_date) AS before,
         full_date - lag(full_date) OVER (PARTITION BY card_key, merchant_key ORDER BY full_date) AS gap
  FROM days
),
card_pairs AS (
  SELECT card_key, merchant_key, CAST(count(*) FILTER (WHERE gap >= 90) AS INTEGER) AS quiet_spells,
         CAST(max(gap) AS INTEGER) AS longest_gap_days,
         arg_max(before, (gap, full_date)) FILTER (WHERE gap IS NOT NULL) AS quiet_from,
         arg_max(full_date, (gap, full_date)) FILTER (WHERE gap IS NOT NULL) AS active_again,
         max(full_date) AS last_line_date
  FROM gaps GROUP BY 1, 2
)
SELECT m.merchant_name, c.card_number, p.quiet_spells, p.longest_gap_days, p.quiet_from,
       p.active_again, p.last_line_date
FROM card_pairs p JOIN dim_merchant m ON p.merchant_key = m.merchant_key
JOIN dim_card c ON p.card_key = c.card_key
WHERE p.longest_gap_days >= 90"""
)

ACQUIRER_MERCHANT_CONCENTRATION = (
    STAR_CTES
    + f""",
am AS (
  SELECT q.acquirer_network_group, m.merchant_name, d.year, d.month,
         CAST(sum(f.settlement_amount) AS {M28}) AS volume
  FROM fact_interchange f JOIN dim_acquirer q ON f.acquirer_key = q.acquirer_key
  JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3, 4
),
per_acquirer AS (
  SELECT acquirer_network_group, year, month, count(*) AS merchants,
         CAST(sum(volume) AS {M28}) AS volume,
         arg_min({{'n': merchant_name, 'v': volume}}, (volume IS NULL, -volume, merchant_name)) AS top
  FROM am GROUP BY 1, 2, 3
)
SELECT acquirer_network_group, year, month, merchants, volume, top.n AS top_merchant,
       top.v AS top_merchant_volume, {bps("top.v", "volume")} AS top_share_bps
FROM per_acquirer"""
)

ACQUIRER_SWITCHERS = (
    STAR_CTES
    + f""",
ma AS (
  SELECT m.merchant_name, q.acquirer_network_group, d.year, d.month,
         CAST(sum(f.settlement_amount) AS {M28}) AS volume
  FROM fact_interchange f JOIN dim_acquirer q ON f.acquirer_key = q.acquirer_key
  JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3, 4
),
main AS (
  SELECT merchant_name, year, month, year * 12 + month - 1 AS mi,
         arg_min({{'a': acquirer_network_group, 'v': volume}},
                 (volume IS NULL, -volume, acquirer_network_group)) AS top
  FROM ma GROUP BY 1, 2, 3
)
SELECT c.merchant_name, c.year, c.month, p.top.a AS prev_acquirer, p.top.v AS prev_volume,
       c.top.a AS acquirer, c.top.v AS volume
FROM main c JOIN main p ON c.merchant_name = p.merchant_name AND p.mi = c.mi - 1
WHERE p.top.a <> c.top.a"""
)

MERCHANT_PRODUCT_MIX = (
    STAR_CTES
    + f""",
mp AS (
  SELECT m.merchant_name, d.year, d.month, g.product_type,
         CAST(sum(f.settlement_amount) AS {M28}) AS volume
  FROM fact_interchange f JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  JOIN dim_category g ON f.category_key = g.category_key
  JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2, 3, 4
),
mv AS (
  SELECT *, CAST(sum(volume) OVER (PARTITION BY merchant_name, year, month) AS {M28}) AS merchant_volume
  FROM mp
)
SELECT merchant_name, year, month, product_type, volume, merchant_volume,
       {bps("volume", "merchant_volume")} AS share_bps
FROM mv"""
)

NIGHTLY_SETTLEMENT_RUN = (
    STAR_CTES
    + MERCHANT_TOTALS_CTE
    + MONTHLY_CTE
    + """
SELECT 'quarantine' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM labelled
  WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_merchant', count(*) FROM dim_merchant
UNION ALL SELECT 'dim_card', count(*) FROM dim_card
UNION ALL SELECT 'dim_acquirer', count(*) FROM dim_acquirer
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'fact_interchange', count(*) FROM fact_interchange
UNION ALL SELECT 'monthly_rank', count(*) FROM ranked
UNION ALL SELECT 'merchant_rank', count(*) FROM merchant_totals
UNION ALL SELECT 'reconciliation', 1"""
)

CLEAN_NAME = "trim(nfc_normalize({}), chr(32) || chr(9) || chr(10) || chr(13) || chr(160))"

CONSOLIDATE_MERCHANTS = (
    LABELLED_CTES
    + f""",
used AS (SELECT merchant AS name, count(*) AS n FROM accepted WHERE merchant IS NOT NULL GROUP BY 1),
listed AS (
  SELECT k.merchant_key AS old_key, coalesce(k.merchant_name, u.name) AS name, coalesce(u.n, 0) AS n
  FROM merchant_keys k FULL JOIN used u ON k.merchant_name = u.name
),
formed AS (SELECT *, {CLEAN_NAME.format("name")} AS form FROM listed),
folded AS (SELECT *, lower(form) AS fold FROM formed WHERE form <> ''),
forms AS (
  SELECT fold, form, sum(n) AS n, min(old_key) AS old_key
  FROM (SELECT fold, form, name, max(n) AS n, min(old_key) AS old_key FROM folded GROUP BY ALL) GROUP BY ALL
),
best AS (
  SELECT fold, form AS merchant_name FROM forms
  QUALIFY row_number() OVER (PARTITION BY fold ORDER BY n DESC, CASE WHEN n = 0 THEN old_key END, form) = 1
),
keyed AS (
  SELECT b.*, (SELECT min(old_key) FROM folded f WHERE f.fold = b.fold) AS key FROM best b
),
merged AS (
  SELECT fold, merchant_name, coalesce(key, (SELECT max(merchant_key) FROM merchant_keys)
    + row_number() OVER (PARTITION BY key IS NULL ORDER BY merchant_name)) AS merchant_key FROM keyed
)
SELECT f.old_key, f.name AS source_name, CAST(f.n AS BIGINT) AS rows,
       CAST(m.merchant_key AS BIGINT) AS merchant_key, m.merchant_name
FROM folded f JOIN merged m ON f.fold = m.fold"""
)

STATE = """
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY id) AS k FROM (
      SELECT DISTINCT {columns} FROM (
        SELECT *, max(received_at) OVER (PARTITION BY id) AS last_at FROM lines WHERE {seen}
      ) WHERE received_at = last_at)
  ) WHERE k = 1"""

WITHDRAWN = "date_trunc('month', timezone('UTC', received_at)) = DATE '2024-12-01'"

WITHDRAW_FEED_FILES = (
    LINES_CTE
    + f""",
gone AS (SELECT DISTINCT batch_id FROM settlement_feed WHERE {WITHDRAWN}),
before AS ({STATE.format(columns=VCOLS, seen="true")}),
after AS ({STATE.format(columns=VCOLS, seen="batch_id NOT IN (SELECT batch_id FROM gone)")}),
ids AS (SELECT DISTINCT id FROM lines WHERE batch_id IN (SELECT batch_id FROM gone))
SELECT i.id AS interchange_id,
       CASE WHEN b.id IS NOT NULL AND a.id IS NULL THEN 'removed'
            WHEN a.id IS NOT NULL AND (b.id IS NULL OR b IS DISTINCT FROM a) THEN 'restored'
            ELSE 'unchanged' END AS outcome,
       b.settlement_amount AS settlement_before, b.interchange_revenue AS revenue_before,
       a.settlement_amount AS settlement_after, a.interchange_revenue AS revenue_after
FROM ids i LEFT JOIN before b ON i.id = b.id LEFT JOIN after a ON i.id = a.id"""
)

CLOSE_MONTH_BOOKS = (
    LINES_CTE
    + f""",
months AS (
  SELECT DISTINCT date_trunc('month', reporting_date) AS first_day,
         timezone('UTC', date_trunc('month', reporting_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS closes
  FROM lines WHERE reporting_date IS NOT NULL
),
seen AS (
  SELECT m.first_day, l.* FROM months m JOIN lines l ON l.received_at < m.closes
  QUALIFY l.received_at = max(l.received_at) OVER (PARTITION BY m.first_day, l.id)
),
closed_versions AS (SELECT DISTINCT first_day, {VCOLS} FROM seen),
closed AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY first_day, id) AS k FROM closed_versions)
  WHERE k = 1 AND date_trunc('month', reporting_date) = first_day
),
now AS ({STATE.format(columns=VCOLS, seen="true")}),
both_sides AS (
  SELECT reporting_date, acquirer_network_group AS g, 1 AS cl, settlement_amount AS cs, interchange_revenue AS cr,
         0 AS nl, 0 AS ns, 0 AS nr FROM closed
  UNION ALL SELECT reporting_date, acquirer_network_group, 0, 0, 0, 1, settlement_amount, interchange_revenue
  FROM now WHERE reporting_date IS NOT NULL
)
SELECT CAST(year(reporting_date) AS INTEGER) AS year, CAST(month(reporting_date) AS INTEGER) AS month,
       g AS acquirer_network_group, CAST(sum(cl) AS BIGINT) AS closed_lines,
       CAST(coalesce(sum(cs), 0) AS {M28}) AS closed_settlement, CAST(coalesce(sum(cr), 0) AS {M28}) AS closed_revenue,
       CAST(sum(nl) AS BIGINT) AS current_lines,
       CAST(coalesce(sum(ns), 0) AS {M28}) AS current_settlement, CAST(coalesce(sum(nr), 0) AS {M28}) AS current_revenue,
       CAST(coalesce(sum(nr), 0) - coalesce(sum(cr), 0) AS DECIMAL(29,2)) AS revenue_adjustment
FROM both_sides GROUP BY 1, 2, 3"""
)

REVENUE_CHANGE_BRIDGE = (
    STAR_CTES
    + f""",
cells AS (
  SELECT d.year * 12 + d.month AS mon, d.year, d.month, f.category_key AS c,
         coalesce(sum(f.settlement_amount), 0) AS v, coalesce(sum(f.interchange_revenue), 0) AS r
  FROM fact_interchange f JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_category g ON f.category_key = g.category_key GROUP BY ALL
),
months AS (SELECT mon, year, month, sum(v) AS v, sum(r) AS r FROM cells GROUP BY ALL),
effects AS (
  SELECT n.*, p.v AS v0, p.r AS r0, CAST(p.r AS DOUBLE) / nullif(CAST(p.v AS DOUBLE), 0) AS q0,
         (SELECT sum(CAST(a.v AS DOUBLE) * coalesce(CAST(b.r AS DOUBLE) / nullif(CAST(b.v AS DOUBLE), 0),
                                                    CAST(p.r AS DOUBLE) / nullif(CAST(p.v AS DOUBLE), 0)))
          FROM cells a LEFT JOIN cells b ON b.mon = a.mon - 1 AND b.c = a.c WHERE a.mon = n.mon) AS e
  FROM months n JOIN months p ON p.mon = n.mon - 1
)
SELECT year, month, CAST(r0 AS {M28}) AS prev_revenue, CAST(r AS {M28}) AS total_revenue,
       CAST(v - v0 AS DOUBLE) * q0 AS volume_effect,
       CASE WHEN v0 <> 0 THEN e - CAST(v AS DOUBLE) * q0 END AS mix_effect,
       CASE WHEN v0 <> 0 THEN CAST(r AS DOUBLE) - e END AS rate_effect
FROM effects"""
)

CARD_COHORT_RETENTION = (
    STAR_CTES
    + f""",
used AS (
  SELECT c.card_key, d.year * 12 + d.month - 1 AS mon, f.interchange_revenue AS r
  FROM fact_interchange f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_card c ON f.card_key = c.card_key
),
cohorts AS (SELECT card_key, min(mon) AS began FROM used GROUP BY 1),
sizes AS (SELECT began, count(*) AS n FROM cohorts GROUP BY 1),
cells AS (
  SELECT began, mon, count(DISTINCT card_key) AS active, sum(r) AS r FROM used JOIN cohorts USING (card_key) GROUP BY 1, 2
)
SELECT CAST(began // 12 AS INTEGER) AS cohort_year, CAST(began % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(mon - began AS INTEGER) AS months_since, CAST(n AS BIGINT) AS cohort_cards,
       CAST(active AS BIGINT) AS active_cards, {bps("active", "n")} AS retention_bps, CAST(r AS {M28}) AS revenue
FROM cells JOIN sizes USING (began)"""
)

INTERCHANGE_FEE_AUDIT = (
    STAR_CTES
    + f""",
rates AS (
  SELECT category_key, {bps("sum(interchange_revenue)", "sum(settlement_amount)")} AS rate_bps
  FROM fact_interchange WHERE category_key IS NOT NULL GROUP BY 1
),
judged AS (
  SELECT f.*, r.rate_bps, CAST(round(CAST(f.settlement_amount * r.rate_bps AS DECIMAL(32,2)) * 0.0001, 2) AS {M28}) AS expected
  FROM fact_interchange f JOIN rates r ON f.category_key = r.category_key
  WHERE r.rate_bps IS NOT NULL AND f.settlement_amount IS NOT NULL AND f.interchange_revenue IS NOT NULL
)
SELECT j.interchange_id, a.acquirer_network_group, g.combined_category, j.settlement_amount, j.interchange_revenue,
       j.rate_bps, j.expected AS expected_revenue, CAST(j.interchange_revenue - j.expected AS DECIMAL(29,2)) AS revenue_gap
FROM judged j JOIN dim_category g ON j.category_key = g.category_key
LEFT JOIN dim_acquirer a ON j.acquirer_key = a.acquirer_key
WHERE abs(j.interchange_revenue - j.expected) > 0.01 + 0.01 * abs(j.settlement_amount)"""
)

FLAT_LINES = """
FROM fact_interchange f LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key LEFT JOIN dim_card c ON f.card_key = c.card_key
LEFT JOIN dim_acquirer a ON f.acquirer_key = a.acquirer_key LEFT JOIN dim_category g ON f.category_key = g.category_key"""

PUBLISH_FLAT_EXTRACT = (
    STAR_CTES
    + f"""
SELECT f.interchange_id, d.full_date, d.year, d.month, d.month_name, d.quarter, m.merchant_name, f.card_key,
       CASE WHEN length(c.card_number) >= 16
            THEN left(c.card_number, 6) || repeat('*', length(c.card_number) - 10) || right(c.card_number, 4)
            ELSE repeat('*', length(c.card_number)) END AS masked_card,
       a.acquirer_network_group, g.usage_type, g.product_type, g.combined_category,
       f.settlement_amount, f.interchange_revenue, f.transaction_count {FLAT_LINES}"""
)

MATCH_REFUNDS = (
    STAR_CTES
    + """,
dated AS (SELECT f.*, d.full_date FROM fact_interchange f LEFT JOIN dim_date d ON f.date_key = d.date_key),
fitting AS (
  SELECT r.interchange_id AS id, p.interchange_id AS purchase_id, p.full_date AS purchase_date, p.settlement_amount AS purchase_amount
  FROM dated r JOIN dated p ON r.card_key = p.card_key AND r.merchant_key = p.merchant_key
  WHERE r.settlement_amount < 0 AND p.full_date <= r.full_date AND p.settlement_amount >= -r.settlement_amount
  QUALIFY row_number() OVER (PARTITION BY r.interchange_id ORDER BY p.full_date DESC, p.interchange_id) = 1
)
SELECT r.interchange_id, r.full_date AS refund_date, r.settlement_amount, r.interchange_revenue,
       p.purchase_id, p.purchase_date, p.purchase_amount
FROM dated r LEFT JOIN fitting p ON r.interchange_id = p.id WHERE r.settlement_amount < 0"""
)

FIND_DOUBLE_SETTLEMENTS = (
    STAR_CTES
    + """,
named AS (
  SELECT f.interchange_id AS id, d.full_date AS day, f.card_key, f.settlement_amount, lower(m.merchant_name) AS shop,
         a.acquirer_network_group AS acquirer
  FROM fact_interchange f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_merchant m ON f.merchant_key = m.merchant_key
  LEFT JOIN dim_acquirer a ON f.acquirer_key = a.acquirer_key WHERE f.settlement_amount <> 0
)
SELECT b.id AS interchange_id, b.day AS full_date, b.acquirer AS acquirer_network_group, b.settlement_amount,
       a.id AS earlier_id, a.day AS earlier_date, a.acquirer AS earlier_acquirer
FROM named b JOIN named a ON a.card_key = b.card_key AND a.settlement_amount = b.settlement_amount AND a.shop = b.shop
 AND b.day - a.day <= 3 AND (a.day < b.day OR (a.day = b.day AND a.id < b.id))
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.day DESC, a.id DESC) = 1"""
)

EXPIRE_CARD_NUMBERS = (
    STAR_CTES
    + """,
used AS (SELECT card_number, max(reporting_date) AS last_used FROM trimmed GROUP BY 1),
aged AS (
  SELECT *, coalesce((SELECT max(reporting_date) FROM trimmed) - last_used > 365, false) AS expired FROM used
)
SELECT c.card_key, CASE WHEN NOT a.expired THEN c.card_number END AS card_number, a.last_used, a.expired
FROM dim_card c JOIN aged a ON c.card_number = a.card_number"""
)

MERCHANTS_SHARING_CARDS = (
    STAR_CTES
    + f""",
used AS (
  SELECT DISTINCT m.merchant_name AS m, c.card_number AS c FROM fact_interchange f
  JOIN dim_merchant m ON f.merchant_key = m.merchant_key JOIN dim_card c ON f.card_key = c.card_key
),
sizes AS (SELECT m, count(*) AS n FROM used GROUP BY 1),
shared AS (SELECT a.m AS ma, b.m AS mb, count(*) AS k FROM used a JOIN used b ON a.c = b.c AND a.m < b.m GROUP BY 1, 2)
SELECT ma AS merchant_a, mb AS merchant_b, CAST(a.n AS BIGINT) AS cards_a, CAST(b.n AS BIGINT) AS cards_b,
       CAST(k AS BIGINT) AS shared_cards, {bps("k", "a.n + b.n - k")} AS overlap_bps
FROM shared JOIN sizes a ON a.m = ma JOIN sizes b ON b.m = mb WHERE k >= 10 AND 100 * k >= 5 * (a.n + b.n - k)"""
)

MENDED = "regexp_replace(regexp_replace(interchange_id, '^TX-', ''), '\\.0$', '')"
MENDED_ID = TYPED_ID.replace("interchange_id", MENDED)

REPAIR_QUARANTINED_LINES = (
    LABELLED_CTES
    + f""",
lines AS (
  SELECT * FROM (SELECT {MENDED_ID} AS id, * EXCLUDE (interchange_id) FROM trimmed) WHERE id IS NOT NULL AND NOT {TOO_LONG}
),
now AS ({STATE.format(columns=VCOLS, seen="true")}),
rejected AS (
  SELECT {MENDED_ID.replace("interchange_id", "raw_id")} AS id, * EXCLUDE (interchange_id), {TOO_LONG} AS long
  FROM labelled WHERE reject_reason IS NOT NULL
)
SELECT r.raw_id, r.id AS interchange_id, r.reject_reason,
       CASE WHEN n.id IS NULL THEN 'rejected'
            WHEN ({", ".join("r." + c for c in VCOLS.split(", ")[1:])}) IS NOT DISTINCT FROM ({", ".join("n." + c for c in VCOLS.split(", ")[1:])}) THEN 'loaded'
            WHEN NOT r.long THEN 'replaced' ELSE 'rejected' END AS outcome,
       r.settlement_amount, r.interchange_revenue
FROM rejected r LEFT JOIN now n ON r.id = n.id"""
)

# Query name -> reference SQL, for the queries whose result the SQL states exactly.
BY_QUERY = {
    "scan_staging": SCAN_STAGING,
    "dq_null_check": DQ_NULL_CHECK,
    "dq_null_counts": DQ_NULL_COUNTS,
    "dq_duplicate_ids": DQ_DUPLICATE_IDS,
    "dq_negative_amounts": DQ_NEGATIVE_AMOUNTS,
    "dq_missing_merchant": DQ_MISSING_MERCHANT,
    "dq_invalid_count": DQ_INVALID_COUNT,
    "dq_duplicate_rows": DQ_DUPLICATE_ROWS,
    "clean_trim": CLEAN_TRIM,
    "clean_drop_duplicates": CLEAN_DROP_DUPLICATES,
    "clean_conform_types": CLEAN_CONFORM_TYPES,
    "clean_quarantine": CLEAN_QUARANTINE,
    "clean_quarantine_strict": CLEAN_QUARANTINE_STRICT,
    "validate_and_quarantine_feed": VALIDATE_AND_QUARANTINE_FEED,
    "clean_fold_spellings": CLEAN_FOLD_SPELLINGS,
    "merchant_spelling_report": MERCHANT_SPELLING_REPORT,
    "dim_date": DIM_DATE,
    "dim_merchant": DIM_MERCHANT,
    "dim_card": DIM_CARD,
    "dim_acquirer": DIM_ACQUIRER,
    "dim_category": DIM_CATEGORY,
    "fact_interchange": FACT_INTERCHANGE,
    "load_star_schema": LOAD_STAR_SCHEMA,
    "star_write_read": STAR_WRITE_READ,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "dim_extend_keys": DIM_EXTEND_KEYS,
    "incremental_star_load": INCREMENTAL_STAR_LOAD,
    "dimension_conformance": DIMENSION_CONFORMANCE,
    "kpi_top_merchants": KPI_TOP_MERCHANTS,
    "kpi_interchange_rate": KPI_INTERCHANGE_RATE,
    "kpi_merchant_rank": KPI_MERCHANT_RANK,
    "kpi_monthly_rank": KPI_MONTHLY_RANK,
    "kpi_rank_change": KPI_RANK_CHANGE,
    "kpi_revenue_trend": KPI_REVENUE_TREND,
    "monthly_top_movers": MONTHLY_TOP_MOVERS,
    "merchant_ytd_revenue": MERCHANT_YTD_REVENUE,
    "kpi_card_performance": KPI_CARD_PERFORMANCE,
    "kpi_acquirer_performance": KPI_ACQUIRER_PERFORMANCE,
    "kpi_category_performance": KPI_CATEGORY_PERFORMANCE,
    "kpi_quarter_performance": KPI_QUARTER_PERFORMANCE,
    "period_rollup": PERIOD_ROLLUP,
    "monthly_active_cards": MONTHLY_ACTIVE_CARDS,
    "merchant_month_share": MERCHANT_MONTH_SHARE,
    "top_cards_per_merchant": TOP_CARDS_PER_MERCHANT,
    "new_cards_by_month": NEW_CARDS_BY_MONTH,
    "refund_summary": REFUND_SUMMARY,
    "rate_band_histogram": RATE_BAND_HISTOGRAM,
    "feed_check_summary": FEED_CHECK_SUMMARY,
    "dq_trend_by_month": DQ_TREND_BY_MONTH,
    "batch_control_totals": BATCH_CONTROL_TOTALS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "resend_report": RESEND_REPORT,
    "merchant_activity_span": MERCHANT_ACTIVITY_SPAN,
    "reconcile_feed_to_fact": RECONCILE_FEED_TO_FACT,
    "upsert_feed_corrections": UPSERT_FEED_CORRECTIONS,
    "settlement_version_history": SETTLEMENT_VERSION_HISTORY,
    "correction_audit": CORRECTION_AUDIT,
    "acquirer_month_share": ACQUIRER_MONTH_SHARE,
    "merchant_top10_months": MERCHANT_TOP10_MONTHS,
    "acquirer_rate_drift": ACQUIRER_RATE_DRIFT,
    "card_dormancy": CARD_DORMANCY,
    "acquirer_merchant_concentration": ACQUIRER_MERCHANT_CONCENTRATION,
    "acquirer_receipt_lag": ACQUIRER_RECEIPT_LAG,
    "acquirer_switchers": ACQUIRER_SWITCHERS,
    "merchant_product_mix": MERCHANT_PRODUCT_MIX,
    "nightly_settlement_run": NIGHTLY_SETTLEMENT_RUN,
    "consolidate_merchants": CONSOLIDATE_MERCHANTS,
    "withdraw_feed_files": WITHDRAW_FEED_FILES,
    "close_month_books": CLOSE_MONTH_BOOKS,
    "revenue_change_bridge": REVENUE_CHANGE_BRIDGE,
    "card_cohort_retention": CARD_COHORT_RETENTION,
    "interchange_fee_audit": INTERCHANGE_FEE_AUDIT,
    "publish_flat_extract": PUBLISH_FLAT_EXTRACT,
    "match_refunds": MATCH_REFUNDS,
    "expire_card_numbers": EXPIRE_CARD_NUMBERS,
    "merchants_sharing_cards": MERCHANTS_SHARING_CARDS,
    "repair_quarantined_lines": REPAIR_QUARANTINED_LINES,
    "find_double_settlements": FIND_DOUBLE_SETTLEMENTS,
}
