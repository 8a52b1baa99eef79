"""DataFrame operators: rollup, dimension, enrichment and fact construction."""
