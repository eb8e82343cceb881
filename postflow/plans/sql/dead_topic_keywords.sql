WITH per_kw AS (
  SELECT keyword, CAST(count(DISTINCT topic) AS INTEGER) AS topics, arg_min(topic, topic_rank) AS winner,
         keyword <> lower(trim(keyword, '#')) OR contains(keyword, ' ') AS dead
  FROM topic_keywords GROUP BY keyword)
SELECT keyword, dead, topics, winner FROM per_kw WHERE dead OR topics >= 2
