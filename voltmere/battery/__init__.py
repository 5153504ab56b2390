"""Per-device time series analyses: sessions, drain, charging and resampling."""
