"""Reports on airports, airlines, routes and the flight network."""
