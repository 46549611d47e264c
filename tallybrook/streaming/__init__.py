"""Starting, resuming and replaying streaming jobs."""
