SELECT DISTINCT * FROM posts
