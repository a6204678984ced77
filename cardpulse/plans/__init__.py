"""Composite reports and the job entry points that read the raw exports."""
