"""DataFrame operators for keyed logs. Each takes typed input and caller-specified key, time and ordering columns."""
