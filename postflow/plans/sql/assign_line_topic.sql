WITH relay AS (SELECT row_number() OVER () AS rid, arrived_at, line FROM relay_lines),
split AS (SELECT rid, string_split(line, ' ') AS toks FROM relay),
tokens AS (
  SELECT rid, j AS pos, lower(trim(toks[j], '#')) AS norm
  FROM split, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS j)),
winners AS (SELECT keyword, arg_min(topic, topic_rank) AS topic FROM topic_keywords GROUP BY keyword),
hits AS (SELECT t.rid, t.pos, t.norm AS keyword, w.topic FROM tokens t JOIN winners w ON t.norm = w.keyword),
first_hit AS (SELECT rid, arg_min(keyword, pos) AS keyword, arg_min(topic, pos) AS topic FROM hits GROUP BY rid)
SELECT r.arrived_at AT TIME ZONE 'UTC' AS arrived_at, r.line, coalesce(f.topic, '') AS topic
FROM relay r LEFT JOIN first_hit f ON r.rid = f.rid
