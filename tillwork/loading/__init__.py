"""Load raw data into the store: upserts, batch validation, quarantine, deletes and audits."""
