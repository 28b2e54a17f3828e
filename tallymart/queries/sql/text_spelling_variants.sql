SELECT *, first(spelling) OVER (PARTITION BY column_name, nfc_normalize(lower(trim(spelling)))
                                ORDER BY n_rows DESC, spelling) AS usual_spelling
FROM (SELECT column_name, spelling, count(*) AS n_rows
      FROM staging_transactions UNPIVOT (spelling FOR column_name IN (country, status, transaction_type))
      GROUP BY ALL)
QUALIFY spelling <> usual_spelling
