"""DataFrame operators: rollups, running totals, reports, reconciliation, catalogue and features."""
