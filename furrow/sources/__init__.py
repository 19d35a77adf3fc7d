"""Record sources: stored tables and their offsets, brokers, text files and generators."""
