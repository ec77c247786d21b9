"""Models, reports, raw-data audits and job entry points."""
