"""DataFrame operators the datasets and checks are built from."""
