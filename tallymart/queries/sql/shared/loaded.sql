-- The good records as the two staging tables would hold them.
transactions AS (SELECT * FROM good WHERE kind = 'TRANSACTION'),
rates AS (SELECT * FROM good WHERE kind = 'CURRENCY')
