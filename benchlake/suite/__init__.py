"""Decision-support benchmark suite: SQL statements and timed runs of the workload."""
