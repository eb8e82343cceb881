WITH marked AS (
  SELECT run_id, app, line_no, line,
         regexp_full_match(line, '-{11} \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} -{11}') AS is_header,
         regexp_split_to_array(regexp_replace(line, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+') AS f
  FROM history_lines),
scanned AS (
  SELECT *, CAST(sum(CAST(is_header AS INTEGER)) OVER w AS INTEGER) AS block,
         last_value(CASE WHEN is_header THEN strptime(substr(line, 13, 19), '%Y-%m-%d %H:%M:%S') END IGNORE NULLS)
           OVER w AS batch_time
  FROM marked WINDOW w AS (PARTITION BY run_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
parsed AS (
  SELECT run_id, app, line_no, batch_time, block, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS n FROM scanned
  WHERE NOT is_header AND length(line) > 1 AND len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL),
lagged AS (SELECT run_id, key, line_no, lag(n) OVER (PARTITION BY run_id, key ORDER BY line_no) AS previous_n, n
           FROM parsed)
SELECT run_id, key, line_no, previous_n, n FROM lagged WHERE n < previous_n
