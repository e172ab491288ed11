"""DataFrame operators: labelling, ranking, deduplication, graphs and annotations."""
