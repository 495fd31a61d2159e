"""Models trained on the feed with MLlib."""
