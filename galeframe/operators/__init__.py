"""Generic DataFrame transformations for keyed time series, with no wind-specific logic."""
