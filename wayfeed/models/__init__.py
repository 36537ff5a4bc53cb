"""Models built from the feeds. Each job trains on historical data, scores a holdout set and logs its metrics."""
