SELECT line, count(*) AS n, min(arrived_at) AT TIME ZONE 'UTC' AS first_at,
  count(*) / (SELECT count(*) FROM relay_lines) AS share
FROM relay_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 50
