"""Whole jobs: the three file-to-file reports and one function per job over a
folder of input tables."""
