SELECT * FROM rich_passengers
