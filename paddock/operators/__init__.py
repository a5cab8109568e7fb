"""Reusable DataFrame operators: keep-first, skew-safe running totals, histograms, top-k, reshaping."""
