"""DataFrame operators over events, users, features and predictions."""
