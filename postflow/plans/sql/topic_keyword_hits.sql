WITH relay AS (SELECT row_number() OVER () AS rid, arrived_at, line FROM relay_lines),
split AS (SELECT rid, string_split(line, ' ') AS toks FROM relay),
tokens AS (
  SELECT rid, j AS pos, lower(trim(toks[j], '#')) AS norm
  FROM split, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS j)),
winners AS (SELECT keyword, arg_min(topic, topic_rank) AS topic FROM topic_keywords GROUP BY keyword),
hits AS (SELECT t.rid, t.pos, t.norm AS keyword, w.topic FROM tokens t JOIN winners w ON t.norm = w.keyword),
first_hit AS (SELECT rid, arg_min(keyword, pos) AS keyword, arg_min(topic, pos) AS topic FROM hits GROUP BY rid),
decided AS (SELECT keyword, topic, count(*) AS decided FROM first_hit GROUP BY keyword, topic),
present AS (SELECT keyword, count(DISTINCT rid) AS present FROM hits GROUP BY keyword),
pairs AS (SELECT DISTINCT keyword, topic FROM topic_keywords)
SELECT p.keyword, p.topic, coalesce(d.decided, 0) AS decided, coalesce(pr.present, 0) AS present
FROM pairs p LEFT JOIN decided d ON d.keyword = p.keyword AND d.topic = p.topic
LEFT JOIN present pr ON pr.keyword = p.keyword
