"""Data quality audits for the feeds and the stored star schema."""
