"""Row-level column expressions that need no shuffle and no Python worker."""
