"""Jobs that run Spark actions against stores, modify the target and return a report."""
