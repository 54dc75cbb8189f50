SELECT * FROM route_revenue
