SELECT post_id, lang FROM social_posts WHERE lang = 'en'
