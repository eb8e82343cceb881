SELECT post_id, lon, lat FROM social_posts
WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50
