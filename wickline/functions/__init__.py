"""Native column expressions. None runs Python per row, and none depends on the session's time zone."""
