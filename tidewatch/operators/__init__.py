"""DataFrame -> DataFrame operators over landed feeds and typed boat tables."""
