SELECT * FROM rich_flights
