"""The race model: raw and valid documents, flattening, dimensions and fact, summaries, jobs."""
