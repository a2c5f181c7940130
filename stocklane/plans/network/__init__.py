"""Distribution network analytics: bottlenecks, routes, supply depth, transfer pools and delay exposure."""
