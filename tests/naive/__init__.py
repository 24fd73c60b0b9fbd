"""Simple, unoptimised single-machine reference implementations that the tests compare the library against."""
