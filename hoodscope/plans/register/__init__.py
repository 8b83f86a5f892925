"""State, history and validation of the restaurant health permit register, based on nightly snapshots."""
