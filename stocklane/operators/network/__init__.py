"""The distribution network as a graph of locations and lanes."""
