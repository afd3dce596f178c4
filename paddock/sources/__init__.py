"""Where documents come from: landed-file listings, JSON Lines backfills, API fetch and landing."""
