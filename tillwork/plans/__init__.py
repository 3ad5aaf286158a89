"""End-to-end pipelines that chain validation, loading and reporting."""
