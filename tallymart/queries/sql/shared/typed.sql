-- The records with typed fields. A value that does not fit is null, and its name is in bad_fields.
staging_columns (kind, place, field, form, is_key) AS (
  VALUES ('TRANSACTION', 1, 'operation_id', '36', true), ('TRANSACTION', 2, 'account_number_from', 'bigint', false),
         ('TRANSACTION', 3, 'account_number_to', 'bigint', false), ('TRANSACTION', 4, 'currency_code', 'int', false),
         ('TRANSACTION', 5, 'country', '50', false), ('TRANSACTION', 6, 'status', '20', false),
         ('TRANSACTION', 7, 'transaction_type', '30', false), ('TRANSACTION', 8, 'amount', 'bigint', false),
         ('TRANSACTION', 9, 'transaction_dt', 'time', false),
         ('CURRENCY', 1, 'date_update', 'time', false), ('CURRENCY', 2, 'currency_code', 'int', true),
         ('CURRENCY', 3, 'currency_code_with', 'int', true), ('CURRENCY', 4, 'currency_with_div', 'rate', false)
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS record_no, * FROM records),
field_values AS (
  SELECT record_no, place, field, form, is_key, coalesce(record ->> ('$.' || field), if_absent) AS written,
         regexp_full_match(written, ' *[+-]?[0-9]+ *') AS is_whole,
         CASE form
           WHEN 'bigint' THEN CASE WHEN is_whole THEN try_cast(written AS BIGINT)::VARCHAR END
           WHEN 'int' THEN CASE WHEN is_whole THEN try_cast(written AS INTEGER)::VARCHAR END
           WHEN 'rate' THEN
             CASE WHEN regexp_full_match(written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  THEN try_cast(trim(written) AS DECIMAL(18, 6))::VARCHAR END
           WHEN 'time' THEN
             CASE WHEN regexp_full_match(
                         written, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                  THEN try_cast(regexp_replace(written, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)::VARCHAR END
           ELSE CASE WHEN length(written) <= try_cast(form AS INTEGER) THEN written END
         END AS fitted
  FROM numbered JOIN staging_columns USING (kind)
  WHERE fault IS NULL
),
typed AS (
  SELECT *
  FROM numbered LEFT JOIN (
    SELECT record_no,
           coalesce(list(field ORDER BY place) FILTER (written IS NOT NULL AND fitted IS NULL), []) AS bad_fields,
           arg_min(field, place) FILTER (is_key AND written IS NULL) AS missing_key,
           bool_or(form = 'time' AND written IS NULL) AS lacks_time,
           max(fitted) FILTER (field = 'operation_id') AS operation_id,
           (max(fitted) FILTER (field = 'account_number_from'))::BIGINT AS account_number_from,
           (max(fitted) FILTER (field = 'account_number_to'))::BIGINT AS account_number_to,
           (max(fitted) FILTER (field = 'currency_code'))::INTEGER AS currency_code,
           max(fitted) FILTER (field = 'country') AS country,
           max(fitted) FILTER (field = 'status') AS status,
           max(fitted) FILTER (field = 'transaction_type') AS transaction_type,
           (max(fitted) FILTER (field = 'amount'))::BIGINT AS amount,
           (max(fitted) FILTER (field = 'transaction_dt'))::TIMESTAMP AS transaction_dt,
           transaction_dt::DATE AS date_update,
           (max(fitted) FILTER (field = 'date_update'))::TIMESTAMP AS rate_dt,
           (max(fitted) FILTER (field = 'currency_code_with'))::INTEGER AS currency_code_with,
           (max(fitted) FILTER (field = 'currency_with_div'))::DECIMAL(18, 6) AS currency_with_div
    FROM field_values
    GROUP BY record_no
  ) USING (record_no)
)
