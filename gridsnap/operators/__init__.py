"""DataFrame transformations from captured pages to table rows. None reads the system clock."""
