"""Input sources: table readers with explicit schemas, file readers, and path and document parsers."""
