"""Customer and service analytics that go beyond the fact tables."""
