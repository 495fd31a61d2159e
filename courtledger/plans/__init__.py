"""Batch loads that populate the player, tournament and match tables from the feed."""
