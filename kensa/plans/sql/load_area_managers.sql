-- Area managers replaced by the feed as text.
SELECT * FROM area_managers
