"""Composed jobs: the cleaning pipeline, reports, audits and exports."""
