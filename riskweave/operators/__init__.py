"""DataFrame operators: segment reports, rule back-tests, profiles, statistics,
ranking metrics, checks, features and sampling."""
