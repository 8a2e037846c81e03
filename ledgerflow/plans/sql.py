"""Plain-SQL statements of what the jobs return, for cross-checking.

The statements are written for DuckDB over the lake tables registered as
views under their table names.  They restate each job's rules
independently of the Spark plans (window functions and joins where the
jobs use aggregations, literal parsing rules where the jobs use column
expressions), so a test that runs both and compares the results checks the
rules rather than one implementation against itself.
"""

from __future__ import annotations

from ledgerflow.functions.parsing import AMOUNT_PATTERN, DATE_PATTERN
from ledgerflow.functions.text import UNICODE_WHITE_SPACE

# The Unicode white space set as a SQL string expression.
WHITE_SPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITE_SPACE)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


AMOUNT_RE = _quote(AMOUNT_PATTERN)
DATE_RE = _quote(DATE_PATTERN)


def key_hash(text_sql: str) -> str:
    """48-bit key: first 12 hex digits of the MD5 of the text."""
    return f"('0x' || substr(md5({text_sql}), 1, 12))::BIGINT"


def none_text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'None')"


def classifier_text_sql(desc: str, merchant: str) -> str:
    return (f"lower(trim(coalesce({desc}, '') || ' ' || coalesce({merchant}, ''), "
            f"{WHITE_SPACE_SQL}))")


_TIME = f"coalesce(nullif(regexp_extract(transaction_date, {DATE_RE}, 2), ''), '00:00')"

# Every landed row with its typed amount and date and its first failing rule.
TYPED_BRONZE_CTE = f"""
typed AS (
  SELECT *,
    CASE WHEN NOT coalesce(contains(email, '@'), false) THEN 'bad_email'
         WHEN NOT coalesce(_amount > 0 OR isnan(_amount), false) THEN 'bad_amount'
         WHEN _date IS NULL THEN 'bad_date' END AS _reason
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(trim(amount, {WHITE_SPACE_SQL}), {AMOUNT_RE})
           THEN TRY_CAST(trim(amount, {WHITE_SPACE_SQL}) AS DOUBLE) END AS _amount,
      CASE WHEN regexp_full_match(transaction_date, {DATE_RE})
                AND CAST(substr({_TIME}, 1, 2) AS INTEGER) < 24
           THEN TRY_CAST(regexp_extract(transaction_date, {DATE_RE}, 1) || ' ' || {_TIME}
                         AS TIMESTAMP) END AS _date
    FROM bronze_txn) t
)"""

SILVER_COLS = ("arrival_seq, file_path, user_id, name, email, phone, street_address, city, "
               "country, transaction_id, _date AS transaction_date, _amount AS amount, currency, "
               "merchant, description, transaction_type, payment_method")

SILVER_CTE = f"""
silver AS (SELECT {SILVER_COLS} FROM typed WHERE _reason IS NULL)"""

# Keyword labels of every distinct classifier text of the landed rows.
LABELS_CTE = f"""
all_texts AS (
  SELECT DISTINCT {classifier_text_sql('description', 'merchant')} AS text FROM bronze_txn
),
scores AS (
  SELECT t.text, s.ordinal, s.category,
         CAST(len(list_filter(s.keywords, lambda k: contains(t.text, k))) AS INTEGER) AS score
  FROM all_texts t CROSS JOIN spend_taxonomy s
),
text_labels AS (
  SELECT text,
         coalesce(list(category ORDER BY ordinal) FILTER (WHERE score = top AND top > 0),
                  CAST([] AS VARCHAR[])) AS labels
  FROM (SELECT *, max(score) OVER (PARTITION BY text) AS top FROM scores) x
  GROUP BY text
),
labeled_silver AS (
  SELECT s.*, l.labels
  FROM silver s JOIN text_labels l
    ON l.text = {classifier_text_sql('s.description', 's.merchant')}
)"""

STAR_CTE = f"""
eligible AS (
  SELECT * FROM labeled_silver
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL
    AND isfinite(amount) AND amount < 1e16
),
fact AS (
  SELECT transaction_id,
         CAST(strftime(transaction_date, '%Y%m%d%H%M') AS BIGINT) AS date_id,
         user_id,
         {key_hash(none_text('transaction_type') + ' || ' + none_text('currency') + ' || ' + none_text('payment_method'))} AS payment_id,
         CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS transaction_amount,
         merchant
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq, file_path) AS rn
        FROM eligible) e
  WHERE rn = 1
),
dim_user AS (
  SELECT user_id, name, street_address AS address, phone AS phone_number, city, country, email
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq, file_path) AS rn
        FROM silver WHERE user_id IS NOT NULL) s
  WHERE rn = 1
),
dim_date AS (
  SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS date_id,
         CAST(year(m) AS INTEGER) AS year, CAST(quarter(m) AS INTEGER) AS quarter,
         CAST(month(m) AS INTEGER) AS month, strftime(m, '%A') AS weekday,
         CAST(day(m) AS INTEGER) AS day, CAST(hour(m) AS INTEGER) AS hour,
         CAST(minute(m) AS INTEGER) AS minute
  FROM (SELECT DISTINCT date_trunc('minute', transaction_date) AS m FROM silver) d
),
dim_payment AS (
  SELECT payment_id, transaction_type AS payment_type, currency AS payment_currency, payment_method
  FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY arrival_seq, file_path) AS rn
        FROM (SELECT *, {key_hash(none_text('transaction_type') + ' || ' + none_text('currency') + ' || ' + none_text('payment_method'))} AS payment_id
              FROM silver) k) r
  WHERE rn = 1
),
category_rows AS (
  SELECT arrival_seq, file_path, transaction_id, merchant, unnest(labels) AS category
  FROM labeled_silver
),
dim_category AS (
  SELECT category_id, category AS category_type, merchant
  FROM (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY arrival_seq, file_path) AS rn
        FROM (SELECT *, {key_hash("category || " + none_text('merchant'))} AS category_id
              FROM category_rows) k) r
  WHERE rn = 1
),
bridge AS (
  SELECT DISTINCT transaction_id, {key_hash("category || " + none_text('merchant'))} AS category_id
  FROM (SELECT transaction_id, merchant, unnest(labels) AS category FROM eligible) e
),
links AS (
  SELECT DISTINCT b.transaction_id, c.category_type
  FROM bridge b JOIN dim_category c USING (category_id)
),
fact_cat AS (
  SELECT f.*, coalesce(l.category_type, 'unclassified') AS category_type
  FROM fact f LEFT JOIN links l USING (transaction_id)
)"""

BASE = "WITH " + ",".join([TYPED_BRONZE_CTE, SILVER_CTE, LABELS_CTE, STAR_CTE])

FACT_COLS = "transaction_id, date_id, user_id, payment_id, transaction_amount"

MONTH = "printf('%04d-%02d', date_id // 100000000, (date_id // 1000000) % 100)"
DAY = ("printf('%04d-%02d-%02d', date_id // 100000000, (date_id // 1000000) % 100, "
       "(date_id // 10000) % 100)")

# New rows for the warehouse: Silver rows of files not yet loaded.
NEW_FILES_CTE = """,
new_files AS (
  SELECT DISTINCT file_path FROM bronze_txn
  WHERE file_path NOT IN (SELECT file_path FROM file_ledger WHERE stage = 'silver_to_gold')
),
new_fact AS (
  SELECT transaction_id,
         CAST(strftime(transaction_date, '%Y%m%d%H%M') AS BIGINT) AS date_id, user_id,
         ('0x' || substr(md5(coalesce(transaction_type, 'None') || coalesce(currency, 'None')
                             || coalesce(payment_method, 'None')), 1, 12))::BIGINT AS payment_id,
         CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS transaction_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq, file_path) AS rn
        FROM silver
        WHERE file_path IN (SELECT file_path FROM new_files)
          AND transaction_id IS NOT NULL AND user_id IS NOT NULL
          AND isfinite(amount) AND amount < 1e16) e
  WHERE rn = 1
),
new_users AS (
  SELECT user_id, name, street_address AS address, phone AS phone_number, city, country, email
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq, file_path) AS rn
        FROM silver WHERE user_id IS NOT NULL
          AND file_path IN (SELECT file_path FROM new_files)) s
  WHERE rn = 1
)"""

STATEMENTS: dict[str, str] = {
    "clean_bronze_to_silver": BASE + " SELECT * FROM silver",
    "stream_silver_clean": BASE + " SELECT * FROM silver",
    "silver_rejects": BASE + """ SELECT arrival_seq, file_path, transaction_id, email, amount,
        transaction_date, _reason AS reason FROM typed WHERE _reason IS NOT NULL""",
    "file_quality_rates": BASE + """ SELECT file_path, count(*) AS n_rows,
        count(*) FILTER (WHERE _reason IS NULL) AS n_kept,
        count(*) FILTER (WHERE _reason = 'bad_email') AS n_bad_email,
        count(*) FILTER (WHERE _reason = 'bad_amount') AS n_bad_amount,
        count(*) FILTER (WHERE _reason = 'bad_date') AS n_bad_date,
        (count(*) FILTER (WHERE _reason IS NULL))::DOUBLE / count(*) AS kept_share
        FROM typed GROUP BY file_path""",
    "bronze_distinct_rows": """SELECT DISTINCT arrival_seq, user_id, name, email, phone,
        street_address, city, country, transaction_id, transaction_date, amount, currency, merchant,
        description, transaction_type, payment_method, channel, device_id FROM bronze_txn""",
    "first_row_per_transaction": BASE + """ SELECT arrival_seq, user_id, name, email, phone,
        street_address, city, country, transaction_id, transaction_date, amount, currency, merchant,
        description, transaction_type, payment_method, n_seen
        FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq, file_path) AS rn,
                     count(DISTINCT arrival_seq) OVER (PARTITION BY transaction_id) AS n_seen
              FROM silver WHERE transaction_id IS NOT NULL) s WHERE rn = 1""",
    "transaction_resends": BASE + """, sends AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, arrival_seq
                                                      ORDER BY file_path) AS rn
                         FROM silver WHERE transaction_id IS NOT NULL) s WHERE rn = 1)
        SELECT transaction_id, count(*) AS n_sends, min(arrival_seq) AS first_seq,
               max(arrival_seq) AS last_seq, arg_min(amount, arrival_seq) AS first_amount,
               arg_max(amount, arrival_seq) AS last_amount, min(transaction_date) AS min_date,
               max(transaction_date) AS max_date, count(DISTINCT description) AS n_descriptions
        FROM sends GROUP BY transaction_id HAVING count(*) >= 2""",
    "payer_first_last_activity": BASE + """ SELECT user_id, min(transaction_date) AS first_date,
        max(transaction_date) AS last_date, count(DISTINCT arrival_seq) AS n_rows
        FROM silver WHERE user_id IS NOT NULL GROUP BY user_id""",
    "user_address_history": BASE + """, once AS (
          SELECT user_id, arrival_seq, city, street_address
          FROM (SELECT *, row_number() OVER (PARTITION BY user_id, arrival_seq ORDER BY file_path) AS rn
                FROM silver WHERE user_id IS NOT NULL) s WHERE rn = 1),
        flagged AS (
          SELECT *, lag(city) OVER w AS pc, lag(street_address) OVER w AS pa,
                 row_number() OVER w AS k
          FROM once WINDOW w AS (PARTITION BY user_id ORDER BY arrival_seq)),
        starts AS (
          SELECT * FROM flagged
          WHERE k = 1 OR city IS DISTINCT FROM pc OR street_address IS DISTINCT FROM pa)
        SELECT user_id,
               CAST(row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS INTEGER) AS version,
               city, street_address, arrival_seq AS valid_from_seq,
               lead(arrival_seq) OVER (PARTITION BY user_id ORDER BY arrival_seq) AS valid_to_seq
        FROM starts""",
    "merchant_name_variants": f"""SELECT merchant_key, CAST(count(*) AS INTEGER) AS n_variants,
        list(merchant ORDER BY merchant COLLATE "C") AS variants
        FROM (SELECT DISTINCT merchant, lower(trim(merchant, {WHITE_SPACE_SQL})) AS merchant_key
              FROM bronze_txn WHERE merchant IS NOT NULL) m
        GROUP BY merchant_key HAVING count(*) >= 2""",
    "layer_preview": BASE + """ SELECT *, CAST(row_number() OVER (ORDER BY arrival_seq, file_path) AS INTEGER) AS rank
        FROM silver ORDER BY arrival_seq, file_path LIMIT 5""",
    "keyword_scores": BASE + " SELECT text, ordinal, category, score FROM scores",
    "keyword_labels": BASE + """ SELECT text, labels, CAST(len(labels) AS INTEGER) AS n_labels
        FROM text_labels""",
    "single_label": BASE + " SELECT text, coalesce(labels[1], 'other') AS category FROM text_labels",
    "primary_category": BASE + f""" SELECT arrival_seq, file_path, transaction_id,
        labels[1] AS primary_category,
        CASE WHEN labels[1] IS NOT NULL THEN {key_hash("labels[1] || " + none_text('merchant'))} END AS category_id
        FROM labeled_silver""",
    "top_categories": BASE + """, pairs AS (SELECT DISTINCT description, merchant FROM silver),
        pair_labels AS (
          SELECT unnest(l.labels) AS category
          FROM pairs p JOIN text_labels l
            ON l.text = """ + classifier_text_sql('p.description', 'p.merchant') + """)
        SELECT category, count(*) AS n_pairs FROM pair_labels GROUP BY category
        ORDER BY n_pairs DESC, category LIMIT 5""",
    "category_pair_counts_per_file": BASE + """, pairs AS (
          SELECT DISTINCT file_path, description, merchant FROM silver),
        pair_labels AS (
          SELECT file_path, unnest(l.labels) AS category
          FROM pairs p JOIN text_labels l
            ON l.text = """ + classifier_text_sql('p.description', 'p.merchant') + """)
        SELECT file_path, category, count(*) AS n_pairs FROM pair_labels GROUP BY file_path, category""",
    "unlabeled_share_by_merchant": BASE + """ SELECT merchant, count(*) AS n_rows,
        count(*) FILTER (WHERE len(labels) = 0) AS n_unlabeled,
        (count(*) FILTER (WHERE len(labels) = 0))::DOUBLE / count(*) AS share
        FROM labeled_silver GROUP BY merchant""",
    "prototype_texts": """SELECT ordinal, category,
        array_to_string(list_concat([category], keywords), ' ') AS prototype_text FROM spend_taxonomy""",
    "build_dim_user": BASE + " SELECT * FROM dim_user",
    "build_dim_date": BASE + " SELECT * FROM dim_date",
    "build_dim_payment": BASE + " SELECT * FROM dim_payment",
    "build_dim_category": BASE + " SELECT * FROM dim_category",
    "build_transaction_fact": BASE + f" SELECT {FACT_COLS} FROM fact",
    "build_category_bridge": BASE + " SELECT * FROM bridge",
    "fact_rejects": BASE + """ SELECT arrival_seq, file_path, transaction_id, user_id, amount,
        CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
             WHEN user_id IS NULL THEN 'null_user_id'
             ELSE 'bad_amount' END AS reason
        FROM silver
        WHERE transaction_id IS NULL OR user_id IS NULL OR NOT isfinite(amount) OR amount >= 1e16""",
    "load_gold_star_schema": BASE + """
        SELECT 'dim_user' AS table_name, count(*) AS n_rows FROM dim_user
        UNION ALL SELECT 'dim_date', count(*) FROM dim_date
        UNION ALL SELECT 'dim_payment', count(*) FROM dim_payment
        UNION ALL SELECT 'dim_category', count(*) FROM dim_category
        UNION ALL SELECT 'transaction_fact', count(*) FROM fact
        UNION ALL SELECT 'transaction_category_bridge', count(*) FROM bridge""",
    "rebuild_warehouse": BASE + """
        SELECT 'dim_user' AS table_name, count(*) AS n_rows FROM dim_user
        UNION ALL SELECT 'dim_date', count(*) FROM dim_date
        UNION ALL SELECT 'dim_payment', count(*) FROM dim_payment
        UNION ALL SELECT 'dim_category', count(*) FROM dim_category
        UNION ALL SELECT 'transaction_fact', count(*) FROM fact
        UNION ALL SELECT 'transaction_category_bridge', count(*) FROM bridge
        UNION ALL SELECT 'file_ledger', 2 * count(DISTINCT file_path) FROM bronze_txn""",
    "layer_report": BASE + """
        SELECT 'bronze' AS layer, 'bronze_txn' AS table_name, count(*) AS n_rows,
               count(DISTINCT file_path) AS n_files FROM bronze_txn
        UNION ALL SELECT 'silver', 'silver', count(*), count(DISTINCT file_path) FROM silver
        UNION ALL SELECT 'gold', 'dim_user', count(*), NULL FROM dim_user
        UNION ALL SELECT 'gold', 'dim_date', count(*), NULL FROM dim_date
        UNION ALL SELECT 'gold', 'dim_payment', count(*), NULL FROM dim_payment
        UNION ALL SELECT 'gold', 'dim_category', count(*), NULL FROM dim_category
        UNION ALL SELECT 'gold', 'transaction_fact', count(*), NULL FROM fact
        UNION ALL SELECT 'gold', 'transaction_category_bridge', count(*), NULL FROM bridge""",
    "gold_export": """SELECT 'transaction_fact' AS table_name, count(*) AS n_rows, 'ok' AS status
        FROM fact_prior UNION ALL SELECT 'dim_user', count(*), 'ok' FROM user_prior""",
    "key_collision_audit": BASE + f""", tuples AS (
          SELECT 'payment' AS dimension,
                 {none_text('transaction_type')} || {none_text('currency')} || {none_text('payment_method')} AS t
          FROM (SELECT DISTINCT transaction_type, currency, payment_method FROM silver) p
          UNION ALL
          SELECT 'category', category || {none_text('merchant')}
          FROM (SELECT DISTINCT merchant, category FROM category_rows) c)
        SELECT dimension, {key_hash('t')} AS key_id, count(*) AS n_tuples,
               count(DISTINCT t) AS n_texts
        FROM tuples GROUP BY 1, 2 HAVING count(*) >= 2""",
    "fact_user_orphans": """SELECT transaction_id, user_id FROM fact_prior f
        WHERE NOT EXISTS (SELECT 1 FROM user_prior u WHERE u.user_id = f.user_id)""",
    "user_prior_drift": BASE + """, pairs AS (
          SELECT p.user_id, c.column_name, c.stored_value, c.new_value
          FROM user_prior p JOIN dim_user d USING (user_id),
          LATERAL (SELECT * FROM (VALUES
            ('name', p.name, d.name), ('address', p.address, d.address),
            ('phone_number', p.phone_number, d.phone_number), ('city', p.city, d.city),
            ('country', p.country, d.country), ('email', p.email, d.email))
            AS v(column_name, stored_value, new_value)) c)
        SELECT * FROM pairs WHERE stored_value IS DISTINCT FROM new_value""",
    "new_bronze_files": """SELECT file_path, count(*) AS n_rows FROM bronze_txn
        WHERE file_path NOT IN (SELECT file_path FROM file_ledger WHERE stage = 'bronze_to_silver')
        GROUP BY file_path""",
    "pending_gold_files": """SELECT file_path, count(*) AS n_rows FROM bronze_txn
        WHERE file_path IN (SELECT file_path FROM file_ledger WHERE stage = 'bronze_to_silver')
          AND file_path NOT IN (SELECT file_path FROM file_ledger WHERE stage = 'silver_to_gold')
        GROUP BY file_path""",
    "incremental_silver": BASE + """ SELECT * FROM silver
        WHERE file_path NOT IN (SELECT file_path FROM file_ledger WHERE stage = 'bronze_to_silver')""",
    "incremental_gold_load": BASE + NEW_FILES_CTE + f""" SELECT {FACT_COLS} FROM fact_prior
        UNION ALL SELECT {FACT_COLS} FROM new_fact
        WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_prior)""",
    "upsert_dim_user": BASE + NEW_FILES_CTE + """ SELECT user_id, name, address, phone_number, city,
        country, email FROM user_prior
        UNION ALL SELECT * FROM new_users WHERE user_id NOT IN (SELECT user_id FROM user_prior)""",
    "merge_conflicts": BASE + NEW_FILES_CTE + """ SELECT * FROM (
        SELECT s.transaction_id, s.date_id AS stored_date_id, n.date_id AS new_date_id,
               s.user_id AS stored_user_id, n.user_id AS new_user_id,
               s.payment_id AS stored_payment_id, n.payment_id AS new_payment_id,
               s.transaction_amount AS stored_amount, n.transaction_amount AS new_amount,
               CAST((s.date_id IS DISTINCT FROM n.date_id)::INT + (s.user_id IS DISTINCT FROM n.user_id)::INT
                    + (s.payment_id IS DISTINCT FROM n.payment_id)::INT
                    + (s.transaction_amount IS DISTINCT FROM n.transaction_amount)::INT AS INTEGER) AS n_diff
        FROM fact_prior s JOIN new_fact n USING (transaction_id)) d WHERE n_diff > 0""",
    "spend_by_category_month": BASE + f""" SELECT {MONTH} AS month, category_type,
        count(*) AS n_transactions, CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount
        FROM fact_cat GROUP BY 1, 2""",
    "spend_by_payer": BASE + """ SELECT user_id, count(*) AS n_transactions,
        CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount,
        sum(transaction_amount)::DOUBLE / count(*) AS avg_amount,
        min(date_id) AS first_date_id, max(date_id) AS last_date_id FROM fact GROUP BY user_id""",
    "daily_spend_by_currency": BASE + f""" SELECT {DAY} AS day, p.payment_currency,
        count(*) AS n_transactions, CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount
        FROM fact f JOIN dim_payment p USING (payment_id) GROUP BY 1, 2""",
    "weekday_hour_volume": BASE + """ SELECT d.weekday, d.hour, count(*) AS n_transactions,
        CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount
        FROM fact f JOIN dim_date d USING (date_id) GROUP BY 1, 2""",
    "payment_mix_by_country": BASE + """ SELECT country, payment_method, n_transactions,
        n_transactions::DOUBLE / sum(n_transactions) OVER (PARTITION BY country) AS share
        FROM (SELECT u.country, p.payment_method, count(*) AS n_transactions
              FROM fact f JOIN dim_user u USING (user_id) JOIN dim_payment p USING (payment_id)
              GROUP BY 1, 2) c""",
    "top_merchants_by_spend": BASE + """ SELECT merchant, n_transactions, total_amount,
        CAST(row_number() OVER (ORDER BY total_amount DESC, merchant COLLATE "C") AS INTEGER) AS rank
        FROM (SELECT merchant, count(*) AS n_transactions,
                     CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount
              FROM fact WHERE merchant IS NOT NULL GROUP BY merchant) m
        ORDER BY total_amount DESC, merchant COLLATE "C" LIMIT 20""",
    "merchant_category_matrix": BASE + """ SELECT c.category_id, c.category_type, c.merchant,
        count(DISTINCT b.transaction_id) AS n_transactions
        FROM bridge b JOIN dim_category c USING (category_id) GROUP BY 1, 2, 3""",
    "labels_per_transaction": BASE + """ SELECT n_labels, count(*) AS n_transactions FROM (
          SELECT f.transaction_id, CAST(count(l.category_type) AS INTEGER) AS n_labels
          FROM fact f LEFT JOIN links l USING (transaction_id) GROUP BY f.transaction_id) x
        GROUP BY n_labels""",
    "category_cooccurrence": BASE + """ SELECT a.category_type AS category_a,
        b.category_type AS category_b, count(*) AS n_transactions
        FROM links a JOIN links b ON a.transaction_id = b.transaction_id
         AND a.category_type COLLATE "C" < b.category_type COLLATE "C"
        GROUP BY 1, 2""",
    "payer_category_share": BASE + """ SELECT c.user_id, c.category_type, c.amount,
        c.amount::DOUBLE / t.total::DOUBLE AS share
        FROM (SELECT user_id, category_type, CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS amount
              FROM fact_cat GROUP BY 1, 2) c
        JOIN (SELECT user_id, sum(transaction_amount) AS total FROM fact GROUP BY 1) t USING (user_id)""",
    "amount_outliers_by_category": BASE + """, lf AS (
          SELECT l.transaction_id, l.category_type, f.transaction_amount
          FROM links l JOIN fact f USING (transaction_id)),
        st AS (SELECT category_type, avg(transaction_amount::DOUBLE) AS mu,
                      stddev_pop(transaction_amount::DOUBLE) AS sd FROM lf GROUP BY 1)
        SELECT transaction_id, category_type, transaction_amount,
               (transaction_amount::DOUBLE - mu) / sd AS z
        FROM lf JOIN st USING (category_type)
        WHERE sd > 0 AND (transaction_amount::DOUBLE - mu) / sd > 3""",
    "monthly_active_payers": BASE + f""", act AS (SELECT DISTINCT user_id, {MONTH} AS month FROM fact),
        firsts AS (SELECT user_id, min(month) AS first_month FROM act GROUP BY 1)
        SELECT month, count(*) AS n_payers,
               count(*) FILTER (WHERE month = first_month) AS n_new_payers
        FROM act JOIN firsts USING (user_id) GROUP BY month""",
    "refund_ratio_by_payer": BASE + """ SELECT user_id, purchase_amount, refund_amount,
        CASE WHEN purchase_amount <> 0 THEN refund_amount::DOUBLE / purchase_amount::DOUBLE END AS refund_ratio
        FROM (SELECT user_id,
                CAST(coalesce(sum(transaction_amount) FILTER (WHERE lower(p.payment_type) = 'purchase'), 0)
                     AS DECIMAL(38,2)) AS purchase_amount,
                CAST(coalesce(sum(transaction_amount) FILTER (WHERE lower(p.payment_type) = 'refund'), 0)
                     AS DECIMAL(38,2)) AS refund_amount
              FROM fact f JOIN dim_payment p USING (payment_id) GROUP BY user_id) r""",
    "cosine_scores": """WITH tv AS (
          SELECT text, CAST(any_value(vector) AS DOUBLE[]) AS v FROM text_vectors
          WHERE vector IS NOT NULL GROUP BY text),
        cv AS (SELECT ordinal, category, CAST(vector AS DOUBLE[]) AS v FROM category_vectors)
        SELECT tv.text, cv.ordinal, cv.category,
               CASE WHEN list_dot_product(tv.v, tv.v) = 0 OR list_dot_product(cv.v, cv.v) = 0 THEN 0.0
                    ELSE list_dot_product(tv.v, cv.v)
                         / (sqrt(list_dot_product(tv.v, tv.v)) * sqrt(list_dot_product(cv.v, cv.v)))
               END AS similarity
        FROM tv CROSS JOIN cv""",
}

_SIMS = STATEMENTS["cosine_scores"]

STATEMENTS["best_category_score"] = f"""WITH sims AS ({_SIMS})
    SELECT text, arg_min(category, (-similarity, ordinal)) AS best_category,
           max(similarity) AS best_similarity FROM sims GROUP BY text"""

STATEMENTS["top_k_categories"] = f"""WITH sims AS ({_SIMS})
    SELECT text, CAST(rk AS INTEGER) AS rank, category, similarity FROM (
      SELECT *, row_number() OVER (PARTITION BY text ORDER BY similarity DESC, ordinal) AS rk
      FROM sims) r WHERE rk <= 3"""

STATEMENTS["embedding_labels"] = f"""WITH sims AS ({_SIMS}),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY text ORDER BY similarity DESC, ordinal) AS rk,
                      row_number() OVER (PARTITION BY text, similarity > 0.3
                                         ORDER BY similarity DESC, ordinal) AS prk
               FROM sims)
    SELECT text,
           CASE WHEN count(*) FILTER (WHERE similarity > 0.3) > 0
                THEN list(category ORDER BY prk) FILTER (WHERE similarity > 0.3 AND prk <= 3)
                ELSE list(category) FILTER (WHERE rk = 1) END AS labels,
           CAST(count(*) FILTER (WHERE similarity > 0.3) AS INTEGER) AS n_candidates
    FROM ranked GROUP BY text"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL of its result."""
    return dict(STATEMENTS)
