"""Data quality audits of the input feeds and of how their issues affect the review."""
