"""DataFrame operators: decoding, ordering, windows, forecasts, checks and reports."""
