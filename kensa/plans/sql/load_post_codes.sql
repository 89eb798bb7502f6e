-- Post codes replaced by the feed as text.
SELECT * FROM post_code_data
