WITH fields AS (
  SELECT run_id, app, line_no, line,
         regexp_split_to_array(regexp_replace(line, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+') AS f
  FROM snapshot_lines),
parsed AS (
  SELECT run_id, app, line_no, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS n FROM fields
  WHERE length(line) > 1 AND len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT run_id, line_no, key AS tag, n FROM parsed WHERE app = 'trending'
