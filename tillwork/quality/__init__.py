"""Data quality: batch checks, the quality gate, row-level findings, and store constraints."""
