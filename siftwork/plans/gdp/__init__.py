"""Extract and clean GDP-by-country tables from stored pages, and build regional reports."""
