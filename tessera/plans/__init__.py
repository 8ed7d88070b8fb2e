"""Named reports and jobs, one module per business domain."""
