SELECT * REPLACE (replace(text, '&amp;', '&') AS text) FROM posts
