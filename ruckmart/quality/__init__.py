"""Declarative data quality checks, and audits for diagnosing their failures."""
