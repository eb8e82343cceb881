WITH terms AS (SELECT list(DISTINCT lower(tag)) AS t FROM tag_lists WHERE list_name = 'track'),
matched AS (
  SELECT p.*, coalesce(list_has_any(regexp_extract_all(lower(p.text), '[#@]?[\p{L}\p{N}_]+'), terms.t), false)
    AS matched
  FROM social_posts p, terms)
SELECT post_id, ts AT TIME ZONE 'UTC' AS ts, text FROM matched
WHERE lang = 'en' AND (matched OR coalesce(lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50, false))
