"""Sources: archive scans, listings, the rule store and the ledger."""
