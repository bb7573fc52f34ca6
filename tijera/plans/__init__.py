"""The jobs: reports, analytics, audits, ingestion, warehouse loads, generators, sketches and models."""
