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
hourly AS (
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS window_start, tag, count(*) AS n
  FROM watched GROUP BY ALL),
last_end AS (SELECT max(window_start) + INTERVAL 1 HOUR AS e FROM hourly),
firsts AS (SELECT tag, min(window_start) + INTERVAL 1 HOUR AS f FROM hourly GROUP BY tag),
grid AS (SELECT tag, unnest(generate_series(f, (SELECT e FROM last_end), INTERVAL 1 HOUR)) AS batch_time FROM firsts),
running AS (
  SELECT g.batch_time, g.tag,
         CAST(sum(coalesce(h.n, 0)) OVER (PARTITION BY g.tag ORDER BY g.batch_time) AS BIGINT) AS n
  FROM grid g LEFT JOIN hourly h ON h.tag = g.tag AND h.window_start + INTERVAL 1 HOUR = g.batch_time)
SELECT batch_time, tag, n FROM running
