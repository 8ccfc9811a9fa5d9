"""Algorithms on the citation graph and the co-authorship network."""
