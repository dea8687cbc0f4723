"""Jobs on the change topics as they arrive."""
