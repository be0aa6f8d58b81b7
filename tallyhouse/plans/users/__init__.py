"""User engagement and customer value analytics."""
