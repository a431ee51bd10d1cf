"""Structured Streaming jobs: scraping pages, staging sheet rows and keeping totals current as data lands."""
