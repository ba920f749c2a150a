"""Web archive (WARC, ISO 28500) file handling, record parsing, and text and metadata extraction."""
