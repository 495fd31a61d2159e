"""Reports, ratings and sketches computed from match results."""
