-- uses: staged payments
WITH RECURSIVE shares AS (
  SELECT account_number_from AS sender, account_number_to AS receiver,
         count(*) / sum(count(*)) OVER (PARTITION BY account_number_from) AS share
  FROM payments
  WHERE account_number_from <> account_number_to
  GROUP BY account_number_from, account_number_to
), accounts AS (
  SELECT account, count(*) OVER () AS n, account IN (SELECT sender FROM shares) AS sends
  FROM (SELECT sender AS account FROM shares UNION SELECT receiver FROM shares)
), scores (iteration, account, sends, score) AS (
  SELECT 0, account, sends, 1 / n FROM accounts
  UNION ALL
  SELECT s.iteration + 1, a.account, a.sends,
         0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(sum(s.score) FILTER (NOT s.sends) OVER (), 0) / n)
  FROM scores s
  JOIN accounts a USING (account)
  LEFT JOIN (SELECT receiver, sum(score * share) AS received
             FROM scores JOIN shares ON sender = account GROUP BY receiver)
    ON receiver = a.account
  WHERE s.iteration < 20
)
SELECT account AS account_number, score FROM scores WHERE iteration = 20
