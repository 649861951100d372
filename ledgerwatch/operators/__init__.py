"""DataFrame operators: scoring, rules, reports, series windows, bar analytics
and the skew-safe lookup join."""
