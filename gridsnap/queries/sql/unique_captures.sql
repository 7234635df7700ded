-- Each capture once.
SELECT DISTINCT * FROM captures
