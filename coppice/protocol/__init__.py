"""Request protocol validation. Rules are column expressions, so they work on a single request or an entire queue."""
