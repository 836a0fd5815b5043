"""End-to-end jobs that read inputs, apply operators and commit the results."""
