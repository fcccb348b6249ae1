"""Read-only audits of run outputs and reported results."""
