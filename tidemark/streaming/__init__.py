"""What streaming jobs are built from: sinks with checkpoints, and state that Spark keeps per key."""
