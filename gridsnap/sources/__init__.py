"""Input readers and table writers: Parquet, JSON Lines, saved HTML pages, text logs and JDBC."""
