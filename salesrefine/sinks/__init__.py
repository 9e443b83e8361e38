"""Output sinks: catalog tables, row-level lineage columns and job logging."""
