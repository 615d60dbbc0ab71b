"""DataFrame operators: staging, facts, histories, marts, rates, reports and checks."""
