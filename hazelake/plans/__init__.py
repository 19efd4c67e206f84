"""End-to-end jobs that write to the lake. Each is safe to rerun after a failure."""
