"""Job entry points: each takes a Spark session and the folder holding the tables."""
