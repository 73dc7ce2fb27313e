"""Storage utilities for shared folders, intermediate results and resumable output tables."""
