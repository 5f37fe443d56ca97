SELECT * FROM posts WHERE posted_at >= TIMESTAMPTZ '2021-09-27 00:00:00+00'
