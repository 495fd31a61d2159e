"""Table maintenance jobs: migrations, corrections, merges, archives and exports."""
