"""Bank transactions: JSON records keyed by client, rolled up to one summary per key."""
