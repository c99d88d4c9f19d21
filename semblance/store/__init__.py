"""The persisted vector table, the index kept in sync with it, and the workspace that contains both."""
