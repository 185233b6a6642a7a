"""Streaming jobs that process new files, checkpoint their progress and stop once caught up."""
