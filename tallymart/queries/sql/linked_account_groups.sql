-- uses: staged payments
WITH RECURSIVE links AS (
  SELECT account_number_from AS account, account_number_to AS partner FROM payments
  UNION
  SELECT account_number_to, account_number_from FROM payments
), smallest (account_number, group_id) USING KEY (account_number) AS (
  SELECT DISTINCT account, account FROM links
  UNION ALL
  SELECT l.partner, min(changed.group_id)
  FROM smallest changed
  JOIN links l ON l.account = changed.account_number
  JOIN recurring.smallest known ON known.account_number = l.partner
  WHERE changed.group_id < known.group_id
  GROUP BY l.partner
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest
