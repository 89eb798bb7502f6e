-- Makers replaced by the feed as text.
SELECT * FROM maker_master
