"""DataFrame -> DataFrame operators over feeds, curated tracks and the reject log."""
