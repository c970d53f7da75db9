"""DataFrame operators: cleaning steps, identity matching and fact joins, series and range
selection, rolling windows, correlation, daily summaries, landing-file bookkeeping, distributed
row numbering, checked broadcasts and load audits."""
