"""DataFrame operators: rolling windows, recurrences, sector joins and ledger logic."""
