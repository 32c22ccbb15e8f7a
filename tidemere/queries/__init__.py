"""The library at work on the raw zone of a film service.

Every query is a function of a session and the folder that holds the service's Parquet tables. Those that
store something do so in a `Workspace` of their own and return what they read back. Beside each module,
`<module>_sql` states the same results in DuckDB SQL, for the tests.

Unless a query says otherwise, a key's latest change is the one with the greatest source time, where an
unreadable time is lowest, and then the greatest change id. Only op 'D' deletes. Text compares exactly, a
change with a null key column has no effect, and a null market is a market like any other.
"""
