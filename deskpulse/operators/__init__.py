"""DataFrame-to-DataFrame operators over ticket tables."""
