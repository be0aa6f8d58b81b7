"""Models trained on the transaction history."""
