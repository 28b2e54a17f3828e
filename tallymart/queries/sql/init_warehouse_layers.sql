WITH cells AS (
  SELECT 'raw_transactions' AS table_name, to_json(t) AS cells FROM raw_transactions t
  UNION ALL SELECT 'raw_currencies', to_json(t) FROM raw_currencies t
  UNION ALL SELECT 'staging_transactions', to_json(t) FROM staging_transactions t
  UNION ALL SELECT 'staging_currencies', to_json(t) FROM staging_currencies t
), layouts (table_name, names) AS (
  VALUES ('raw_transactions', ['id', 'raw_json', 'object_type', 'loaded_at']),
         ('raw_currencies', ['id', 'raw_json', 'object_type', 'loaded_at']),
         ('staging_transactions', ['operation_id', 'account_number_from', 'account_number_to', 'currency_code',
                                   'country', 'status', 'transaction_type', 'amount', 'transaction_dt', 'date_update']),
         ('staging_currencies', ['date_update', 'currency_code', 'currency_code_with', 'currency_with_div']),
         ('global_metrics', ['date_update', 'currency_from', 'amount_total', 'cnt_transactions',
                             'avg_transactions_per_account', 'cnt_accounts_make_transactions'])
)
SELECT table_name, column_name, column_position, count(cells) AS n_rows, count(cells ->> column_name) AS n_filled
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_position
      FROM layouts)
LEFT JOIN cells USING (table_name)
GROUP BY ALL
