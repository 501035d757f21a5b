"""DataFrame operators: rental reports, rental and sales analytics, graph and approximate queries."""
