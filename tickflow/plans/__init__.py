"""Query patterns that keep partitions balanced under data skew."""
