"""Reports over captures and stored tables: collector health, data quality, lag and versions."""
