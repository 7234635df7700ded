"""Models fitted on the tables: thresholds, forecasts, segments and column layouts."""
