"""Cross-document item reports: serial numbers, customer reach and deletion eligibility."""
