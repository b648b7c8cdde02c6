-- The registry in force. A statement that uses edited_registry gets that one in its place.
SELECT * FROM monitored_assets
