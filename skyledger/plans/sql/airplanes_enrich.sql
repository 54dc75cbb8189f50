SELECT * FROM rich_airplanes
