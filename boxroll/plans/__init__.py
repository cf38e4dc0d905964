"""Multi-tier plans: one downsampling pass, repeated passes and reports."""
