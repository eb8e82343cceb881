WITH posts AS (
  SELECT post_id, ts, user_id, lang, string_split_regex(text, '\r\n|\r|\n') AS parts
  FROM social_posts WHERE text IS NOT NULL),
lines AS (
  SELECT post_id, ts, user_id, lang, CAST(i - 1 AS INTEGER) AS line_no, parts[i] AS line
  FROM posts, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i))
SELECT post_id, ts AT TIME ZONE 'UTC' AS ts, line_no, line FROM lines
