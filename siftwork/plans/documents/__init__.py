"""Word counts and word clouds for a collection of documents."""
