-- uses: staged payments
SELECT transaction_dt::DATE AS business_day, currency_code, count(*) AS n_operations,
       count(*) FILTER (was_reversed) AS n_reversed, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount_gross,
       coalesce(sum(amount) FILTER (NOT was_reversed), 0)::DECIMAL(38, 0) AS amount_net
FROM (SELECT *, EXISTS (SELECT 1 FROM transactions r
                        WHERE r.operation_id = p.operation_id AND r.status = 'reversed'
                          AND r.transaction_dt >= p.transaction_dt) AS was_reversed
      FROM payments p
      WHERE operation_id <> '' AND transaction_dt IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY operation_id
                                 ORDER BY transaction_dt, currency_code NULLS FIRST, amount NULLS FIRST) = 1)
GROUP BY ALL
