"""DataFrame operators: drift, validation, expectations, routing and profiles."""
