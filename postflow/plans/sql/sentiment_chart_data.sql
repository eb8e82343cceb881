WITH fields AS (
  SELECT run_id, app, line_no, line,
         regexp_split_to_array(regexp_replace(line, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+') AS f
  FROM snapshot_lines),
parsed AS (
  SELECT run_id, app, line_no, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS n FROM fields
  WHERE length(line) > 1 AND len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL),
keys AS (
  SELECT run_id, line_no, key, split_part(key, ':', 1) AS topic,
         CASE WHEN contains(key, ':') THEN split_part(key, ':', 2) ELSE '' END AS sentiment, n
  FROM parsed WHERE app = 'sentiment'),
slotted AS (SELECT *, CASE sentiment WHEN 'neu' THEN 2 WHEN 'neg' THEN 1 ELSE 0 END AS slot FROM keys),
last AS (SELECT run_id, topic, slot, arg_max(n, line_no) AS n FROM slotted GROUP BY ALL),
pivoted AS (
  SELECT run_id, topic, coalesce(max(n) FILTER (WHERE slot = 0), 0) AS pos,
         coalesce(max(n) FILTER (WHERE slot = 1), 0) AS neg, coalesce(max(n) FILTER (WHERE slot = 2), 0) AS neu
  FROM last GROUP BY ALL)
SELECT run_id, topic, pos, neg, neu, pos + neg + neu AS total,
       CASE WHEN pos + neg + neu > 0 THEN pos / (pos + neg + neu) END AS pos_share,
       CASE WHEN pos + neg + neu > 0 THEN neg / (pos + neg + neu) END AS neg_share,
       CASE WHEN pos + neg + neu > 0 THEN neu / (pos + neg + neu) END AS neu_share
FROM pivoted ORDER BY run_id, topic
