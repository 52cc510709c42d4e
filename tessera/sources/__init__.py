"""Readers for the raw inputs: click logs, impression CSVs and text-line files."""
