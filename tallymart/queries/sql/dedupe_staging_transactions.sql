SELECT *, count(*) AS n_copies FROM staging_transactions GROUP BY ALL
