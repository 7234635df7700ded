SELECT * FROM sync_staging WHERE upper(feed) = 'MSTRAN'
