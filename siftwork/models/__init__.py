"""Models whose training and scoring run as Spark jobs."""
