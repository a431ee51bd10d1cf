"""Composed jobs: the models, reports, staging, checks and page scrapers built from the operators."""
