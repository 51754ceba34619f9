"""Network-traffic analytics on Spark: packets to window features, scores and alerts."""
