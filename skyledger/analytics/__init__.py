"""Airline metrics, implemented as DataFrame transformations on cleaned tables. None reads or writes a dataset."""
