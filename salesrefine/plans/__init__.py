"""Business rules as lazy DataFrame transformations. Nothing in this package reads or writes tables."""
