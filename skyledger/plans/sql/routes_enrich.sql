SELECT * FROM rich_routes
