"""Output sinks. Every sink is idempotent: replaying a batch does not write duplicates."""
