"""Reusable distributed building blocks: size-checked joins, consecutive keys, chunked scans,
connected components and frequent-item summaries."""
