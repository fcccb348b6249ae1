"""End-to-end jobs, composed from the operators and driven by requests."""
