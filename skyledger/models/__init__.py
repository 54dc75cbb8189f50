"""Fare, demand and passenger models. Each scans the tickets once and is fitted on aggregates."""
