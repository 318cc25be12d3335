"""Domain pipelines built from the operators: flights, booking star,
dashboard, sales star, OLAP and snapshots."""
