WITH posts AS (
  SELECT post_id, ts, user_id, lang, string_split_regex(text, '\r\n|\r|\n') AS parts
  FROM social_posts WHERE text IS NOT NULL),
lines AS (
  SELECT post_id, ts, user_id, lang, CAST(i - 1 AS INTEGER) AS line_no, parts[i] AS line
  FROM posts, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i)),
split AS (SELECT post_id, ts, user_id, lang, line_no, string_split(line, ' ') AS toks FROM lines),
tokens AS (
  SELECT post_id, ts, user_id, lang, line_no, CAST(j - 1 AS INTEGER) AS pos, toks[j] AS token
  FROM split, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS j)),
hashtags AS (
  SELECT post_id, line_no, pos, lower(trim(token, '#')) AS tag FROM tokens
  WHERE starts_with(token, '#') AND lower(trim(token, '#')) <> '')
SELECT tag, count(*) AS n, count(DISTINCT post_id) AS posts FROM hashtags GROUP BY tag
