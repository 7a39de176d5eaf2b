"""DataFrame operators over records, rule rows, listings and the ledger."""
