"""Business logic, with one package per domain.

Operators are functions from a `Snapshot` to a DataFrame. Jobs take a `TableStore` and publish to
it. Each package's `queries` module holds the entry points, which take a session and a folder.
"""
