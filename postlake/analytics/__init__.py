"""DataFrame transformations for analysing posts, comments and ingestion health."""
