-- Each logged database call once.
SELECT DISTINCT * FROM db_calls
