"""Ticket sales: sell events rolled up to a ticket total and an ordered seat list per movie."""
