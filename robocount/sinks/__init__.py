"""Sinks: the partitioned rule store and the CSV statistics ledger."""
