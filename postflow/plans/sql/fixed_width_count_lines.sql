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
watched AS (
  SELECT t.*, lower(trim(t.token, '#')) AS tag
  FROM tokens t JOIN (SELECT DISTINCT tag AS w FROM tag_lists WHERE list_name = 'watch') ON t.token = w
  WHERE lower(trim(t.token, '#')) NOT IN (SELECT tag FROM tag_lists WHERE list_name = 'stop')),
counts AS (SELECT tag, count(*) AS n FROM watched GROUP BY tag)
SELECT tag, n, CASE WHEN length(tag) >= 40 THEN tag ELSE rpad(tag, 40, ' ') END || ' ' || CAST(n AS VARCHAR) AS text
FROM counts
