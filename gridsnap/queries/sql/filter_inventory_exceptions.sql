SELECT * FROM feed_status WHERE upper(status) = 'NOK' AND upper(feed) = 'STOCKOL'
