"""Bronze layer: raw JSON ingested as string columns with lineage, plus audits and reports on that data."""
