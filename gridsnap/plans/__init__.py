"""Load, import, maintenance and export jobs built from operators and tables."""
