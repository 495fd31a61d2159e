CASE WHEN @cell NOT IN {{missing_markers}} THEN @cell END
