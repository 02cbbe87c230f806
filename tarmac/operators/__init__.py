"""DataFrame operators of the flight study: enrichment, features, profiles and summaries."""
