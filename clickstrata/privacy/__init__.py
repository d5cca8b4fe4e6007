"""Jobs that protect personal data: masking, audits and erasure."""
