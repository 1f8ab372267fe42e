"""End-to-end jobs over an input folder: choose a snapshot, compute, write, return."""
