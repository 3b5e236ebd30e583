"""Structured Streaming jobs. Each resumes from its checkpoint when restarted with the same ``out_dir``."""
