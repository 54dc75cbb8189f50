SELECT * FROM rich_airports
