"""Fraud detection rules and link analysis for identifying suspicious transactions and accounts."""
