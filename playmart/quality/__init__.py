"""Data quality profiles and audits for detecting issues in the inputs and the star schema."""
