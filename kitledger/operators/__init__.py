"""DataFrame transformations shared by the loads, reports and streams."""
