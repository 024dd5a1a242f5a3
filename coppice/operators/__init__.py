"""DataFrame operators for preparing features, scoring splits and evaluating predictions."""
