"""Readers for the landed tables and the text report formats, and the text writers."""
from castbook.sources.landed import (
    classified_lines,
    distinct_lines,
    malformed_lines,
    parsed_credits,
)
from castbook.sources.saved_counts import saved_actor_counts
from castbook.sources.shared import new_output_dir, shared_dir

__all__ = [
    "classified_lines",
    "distinct_lines",
    "malformed_lines",
    "new_output_dir",
    "parsed_credits",
    "saved_actor_counts",
    "shared_dir",
]
